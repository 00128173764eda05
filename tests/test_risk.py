"""Violation risk scores: no look ahead, and errors on held-out years within limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelwatch.plans.risk import violation_risk_scores_query, year_after
from parcelwatch.sources.tables import CityTables, table_path

DATES = {"violations": "casecreateddate", "case_investigations": "investigationcompleted", "complaints": "complaintdate", "business_licenses": "initialissuedate"}


def test_later_events_leave_the_scores_unchanged(spark, sf001, tmp_path):
    tables = CityTables(spark, sf001)
    for name, date in DATES.items():
        tables[name].where(F.col(date) < "2024-01-01").repartition(3).write.parquet(table_path(str(tmp_path), name))
    scores = {r["opa_account_num"]: (r["probability"], r["violated"]) for r in violation_risk_scores_query(spark, sf001).collect()}
    known = {r["opa_account_num"]: (r["probability"], r["violated"]) for r in violation_risk_scores_query(spark, str(tmp_path)).collect()}
    assert {k: p for k, (p, _) in scores.items()} == {k: p for k, (p, _) in known.items()}
    assert any(v for _, v in scores.values()) and not any(v for _, v in known.values())


def test_scores_tell_cited_from_other_properties(spark, sf001):
    for cutoff in (dt.date(2024, 1, 1), dt.date(2022, 7, 1)):
        rows = violation_risk_scores_query(spark, sf001, cutoff=cutoff).collect()
        cited, others = ([r["probability"] for r in rows if r["violated"] == v] for v in (True, False))
        ahead = sum((a > b) + (a == b) / 2 for a in cited for b in others) / (len(cited) * len(others))
        assert ahead > 0.65 and abs(sum(r["probability"] for r in rows) - len(cited)) < 0.1 * len(rows)


def test_leap_days_have_years_after_them():
    assert year_after(dt.date(2024, 2, 29)) == dt.date(2025, 2, 28) and year_after(dt.date(2024, 1, 1), -3) == dt.date(2021, 1, 1)
