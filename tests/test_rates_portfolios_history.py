"""Tract enforcement rates, owner portfolio totals and snapshot history on small built rows.

Each job is checked against values worked out by hand or by a brute-force
pass in plain Python over the same rows; the rows include nulls, repeated
rows, unplaced accounts and tracts with nothing in them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT
from parcelwatch.operators.stats import poisson_count_interval
from parcelwatch.plans.areas import tract_enforcement_rates
from parcelwatch.plans.publish import snapshot_history

Z = 1.959963984540054


def poisson_cdf(k: int, mu: float) -> float:
    """P(X <= k) for X ~ Poisson(mu), summed in log space so large counts do not underflow."""
    if mu <= 0:
        return 1.0
    logs = [-mu + i * math.log(mu) - math.lgamma(i + 1) for i in range(k + 1)]
    top = max(logs)
    return math.exp(top) * sum(math.exp(x - top) for x in logs)


def exact_limits(k: int, alpha: float = 0.05) -> tuple[float, float]:
    """Exact Poisson limits by bisection: P(X >= k | lo) = alpha/2 and P(X <= k | hi) = alpha/2."""
    def solve(f, lo, hi):
        for _ in range(200):
            mid = (lo + hi) / 2
            if f(mid) > 0:
                hi = mid
            else:
                lo = mid
        return (lo + hi) / 2

    reach = k + 10 * math.sqrt(k) + 50
    lower = 0.0 if k == 0 else solve(lambda mu: (1 - poisson_cdf(k - 1, mu)) - alpha / 2, 0.0, reach)
    upper = solve(lambda mu: alpha / 2 - poisson_cdf(k, mu), 0.0, reach)
    return lower, upper


def byar(k: int) -> tuple[float, float]:
    lower = 0.0 if k == 0 else k * (1 - 1 / (9 * k) - Z / (3 * math.sqrt(k))) ** 3
    k1 = k + 1
    return lower, k1 * (1 - 1 / (9 * k1) + Z / (3 * math.sqrt(k1))) ** 3


def test_poisson_interval_is_close_to_the_exact_one(spark):
    counts = [0, 1, 2, 3, 5, 10, 19, 20, 21, 40, 200, 5000, None]
    df = spark.createDataFrame([(k,) for k in counts], "k bigint")
    low, high = poisson_count_interval("k")
    got = df.select("k", low.alias("lo"), high.alias("hi")).collect()
    for row in got:
        if row.k is None:
            assert row.lo is None and row.hi is None
            continue
        exact_lo, exact_hi = exact_limits(row.k)
        assert row.hi == pytest.approx(byar(row.k)[1], rel=1e-9)
        assert row.lo == pytest.approx(byar(row.k)[0], rel=1e-9, abs=1e-12)
        assert row.hi == pytest.approx(exact_hi, rel=0.01)
        assert row.lo == pytest.approx(exact_lo, rel=0.01, abs=0.02)
        assert row.lo <= row.k < row.hi


ACCOUNT_SCHEMA = ("opa_account_num string, kind string, number_complaints bigint, "
                  "overall_num_investigations bigint, total_violations bigint")


def test_tract_enforcement_rates_count_licensed_accounts_only(spark):
    tracts = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "geoid string")
    placed = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("c", "t1"), ("d", "t2"), ("e", "t3")],
                                   "opa_account_num string, geoid string")
    accounts = spark.createDataFrame([
        ("a", "licensed", 6, 1, 0),      # each of its three complaints has two versions of a request
        ("b", "licensed", 0, None, 2),   # null investigations add nothing
        ("c", "flagged", 9, 9, 9),       # flagged accounts are not licensed properties
        ("d", "flagged", 4, 4, 4),       # t2 has no licensed property
        ("z", "licensed", 7, 7, 7),      # never placed in a tract
    ], ACCOUNT_SCHEMA)
    complaints = spark.createDataFrame([("a",)] * 3 + [("c",), ("z",)], "opa_account_num string")
    got = {r.geoid: r for r in tract_enforcement_rates(placed, accounts, complaints, tracts).collect()}
    assert set(got) == {"t1", "t2", "t3"}
    t1 = got["t1"]
    assert (t1.licensed_properties, t1.complaints, t1.investigations, t1.violations) == (2, 3, 1, 2)
    assert t1.complaints_per_property == pytest.approx(1.5)
    assert t1.investigations_per_property == pytest.approx(0.5)
    lo, hi = byar(3)
    assert t1.complaints_per_property_low == pytest.approx(lo / 2)
    assert t1.complaints_per_property_high == pytest.approx(hi / 2)
    for geoid in ("t2", "t3"):
        row = got[geoid]
        assert (row.licensed_properties, row.complaints, row.investigations, row.violations) == (0, 0, 0, 0)
        assert row.complaints_per_property is None and row.violations_per_property_high is None


def test_snapshot_history_follows_each_account_over_its_dates(spark):
    d1, d2, d3 = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    snapshots = spark.createDataFrame([
        ("a", 2, 1.5, d1), ("a", 2, 1.5, d1),   # an account's measures repeat on each of its rows
        ("a", 5, None, d2),
        ("a", 4, 3.0, d3),
        ("b", 1, 2.0, d3),
        ("c", 0, 0.0, d1),                        # gone after the first date
    ], "opa_account_num string, number_complaints bigint, time_to_resolution double, snapshot_date date")
    got = sorted(tuple(r) for r in snapshot_history(snapshots, ("number_complaints", "time_to_resolution"))
                 .collect())
    assert got == sorted([
        ("a", d1, "number_complaints", 2.0, None, None),
        ("a", d1, "time_to_resolution", 1.5, None, None),
        ("a", d2, "number_complaints", 5.0, 2.0, 3.0),
        ("a", d2, "time_to_resolution", None, 1.5, None),
        ("a", d3, "number_complaints", 4.0, 5.0, -1.0),
        ("a", d3, "time_to_resolution", 3.0, None, None),
        ("b", d3, "number_complaints", 1.0, None, None),
        ("b", d3, "time_to_resolution", 2.0, None, None),
        ("c", d1, "number_complaints", 0.0, None, None),
        ("c", d1, "time_to_resolution", 0.0, None, None),
    ])


def test_tract_rates_over_the_tables_match_a_brute_force_pass(spark, sf0001):
    from parcelwatch.plans.areas import AreaInputs

    a = AreaInputs(spark, sf0001)
    placed = {r.opa_account_num: r.geoid for r in a.placed.collect()}
    complaints = Counter(r.opa_account_num for r in a.cohort_complaints.select("opa_account_num").collect())
    totals: dict[str, list[int]] = {}
    for r in a.accounts.where(F.col("kind") == "licensed").collect():
        if r.opa_account_num in placed:
            t = totals.setdefault(placed[r.opa_account_num], [0, 0, 0, 0])
            t[0] += 1
            t[1] += complaints[r.opa_account_num]
            t[2] += r.overall_num_investigations or 0
            t[3] += r.total_violations or 0
    got = tract_enforcement_rates(a.placed, a.accounts, a.cohort_complaints, a.tables.census_tracts).collect()
    assert len(got) == a.tables.census_tracts.count()
    for r in got:
        n, c, i, v = totals.get(r.geoid, [0, 0, 0, 0])
        assert (r.licensed_properties, r.complaints, r.investigations, r.violations) == (n, c, i, v)
        if n:
            assert r.violations_per_property == pytest.approx(v / n)
            assert r.violations_per_property_high == pytest.approx(byar(v)[1] / n)


def test_snapshot_history_round_trips_the_reports_of_each_date(spark, sf0001):
    from parcelwatch.config import DEFAULT
    from parcelwatch.plans.publish import report_snapshot_history_query
    from parcelwatch.plans.report import build_report

    dates = (dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    history = report_snapshot_history_query(spark, sf0001, dates=dates).cache()
    for day in dates:
        report = build_report(spark, sf0001, DEFAULT.with_as_of(day))
        expected = {(r.opa_account_num, float(r.number_complaints), None if r.time_to_resolution is None
                     else float(r.time_to_resolution)) for r in report.collect()}
        rows = history.where((F.col("snapshot_date") == F.lit(day))
                             & F.col("measure").isin("number_complaints", "time_to_resolution")).collect()
        by_account: dict[str, dict[str, float]] = {}
        for r in rows:
            by_account.setdefault(r.opa_account_num, {})[r.measure] = r.value
        got = {(a, m["number_complaints"], m["time_to_resolution"]) for a, m in by_account.items()}
        assert got == expected and len(got) > 0
    later = history.where((F.col("snapshot_date") == F.lit(dates[1])) & F.col("previous_value").isNotNull())
    assert later.where(F.col("change") != F.col("value") - F.col("previous_value")).count() == 0


def test_tract_enforcement_trend_sums_licensed_accounts_per_year(spark):
    from parcelwatch.plans.areas import tract_enforcement_trend

    placed = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("c", "t1"), ("d", "t2")],
                                   "opa_account_num string, geoid string")
    accounts = spark.createDataFrame([
        ("a", "licensed", 0, 0, 0), ("b", "licensed", 0, 0, 0), ("c", "flagged", 0, 0, 0),
        ("d", "licensed", 0, 0, 0),
    ], ACCOUNT_SCHEMA)
    history = spark.createDataFrame([
        ("a", 2023, 2, 1, 0), ("b", 2023, 1, 0, 3), ("a", 2024, 0, 0, 1),
        ("c", 2023, 9, 9, 9),   # flagged: not counted
        ("z", 2023, 5, 5, 5),   # not placed in any tract
        ("d", None, 1, 0, 0),   # a complaint with no date still counts, under a null year
    ], "opa_account_num string, year int, complaints bigint, investigations bigint, violations bigint")
    got = {(r.geoid, r.year): r for r in tract_enforcement_trend(placed, accounts, history).collect()}
    years = range(2018, 2025)   # the run date is the first day of 2025
    assert set(got) == {(t, y) for t in ("t1", "t2") for y in years} | {("t2", None)}
    early = got[("t1", DEFAULT.lookback_start.year - 1)]   # only violations are read that far back
    assert (early.complaints, early.investigations, early.violations) == (None, None, 0)
    assert early.complaints_per_property_high is None and early.violations_per_property_high > 0
    quiet = got[("t2", 2023)]
    assert (quiet.complaints, quiet.investigations, quiet.violations) == (0, 0, 0)
    r = got[("t1", 2023)]
    assert (r.licensed_properties, r.complaints, r.investigations, r.violations) == (2, 3, 1, 3)
    assert r.complaints_per_property == pytest.approx(1.5)
    assert r.violations_per_property_high == pytest.approx(byar(3)[1] / 2)
    assert got[("t1", 2024)].violations_per_property == pytest.approx(0.5)
    assert got[("t2", None)].licensed_properties == 1


def test_tract_trend_over_the_tables_matches_a_brute_force_pass(spark, sf0001):
    from parcelwatch.plans.areas import AreaInputs, tract_enforcement_trend
    from parcelwatch.plans.enforcement import account_enforcement_history

    a = AreaInputs(spark, sf0001)
    history = account_enforcement_history(a.cohort_complaints, a.tables.case_investigations, a.tables.violations,
                                          a.cohort)
    licensed = {r.opa_account_num for r in a.accounts.where(F.col("kind") == "licensed").collect()}
    tract = {r.opa_account_num: r.geoid for r in a.placed.collect() if r.opa_account_num in licensed}
    exposure: dict[str, int] = {}
    for g in tract.values():
        exposure[g] = exposure.get(g, 0) + 1
    expected: dict[tuple, list[int]] = {}
    for r in history.collect():
        if r.opa_account_num in tract:
            e = expected.setdefault((tract[r.opa_account_num], r.year), [0, 0, 0])
            e[0] += r.complaints
            e[1] += r.investigations
            e[2] += r.violations
    got = tract_enforcement_trend(a.placed, a.accounts, history).collect()
    found = {(r.geoid, r.year): [r.complaints or 0, r.investigations or 0, r.violations] for r in got}
    assert {k: v for k, v in found.items() if any(v)} == expected
    assert {r.geoid for r in got} == set(exposure)
    for r in got:
        n = exposure[r.geoid]
        assert r.licensed_properties == n
        if r.year is not None and r.year < DEFAULT.lookback_start.year:
            assert r.complaints is None and r.investigations_per_property_low is None
            continue
        assert r.complaints_per_property == pytest.approx(r.complaints / n)
        assert r.investigations_per_property_low == pytest.approx(byar(r.investigations)[0] / n, abs=1e-12)
