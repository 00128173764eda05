"""Similar names, density clusters, bootstrap limits and found priorities, against brute force or reference SQL."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwatch import session
from parcelwatch.operators import clusters
from parcelwatch.operators.clusters import density_clusters
from parcelwatch.operators.stats import correlation_limits
from parcelwatch.plans import areas, reference_sql, report
from parcelwatch.plans.outputs import run_key
from parcelwatch.session import output_path
from parcelwatch.sinks.pointer import current
from tests.compare import assert_same


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_clusters_equal_a_textbook_version(spark):
    r = random.Random(2)
    sites = [(f"s{i:03d}", round(r.uniform(0, 0.05), 3), round(r.uniform(0, 0.02), 3)) for i in range(220)] + [(f"t{i}", 0.2, 0.2) for i in range(4)]

    def close(a, b):
        half = math.sin(math.radians(b[2] - a[2]) / 2) ** 2 + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6378137 * math.asin(math.sqrt(half)) <= 250

    near = {a[0]: [b[0] for b in sites if close(a, b)] for a in sites}
    cores = {s for s, others in near.items() if len(others) >= 4}
    cluster = {}
    for core in sorted(cores):
        stack = [core]
        while stack:
            if (s := stack.pop()) not in cluster:
                cluster[s] = core
                stack += [o for o in near[s] if o in cores]
    want = [(s, x, y, len(near[s]), s in cores, min((cluster[o] for o in near[s] if o in cores), default=None)) for s, x, y in sites]
    got = density_clusters(spark.createDataFrame(sites, "site string, x double, y double"), "site", 250.0, 4)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(set(cluster.values())) > 3 and len(cores) < 200


def test_a_crowd_of_sites_is_stored_without_its_pairs(spark, monkeypatch):
    sites = spark.createDataFrame([(f"s{i:03d}", i * 1e-6, 0.0) for i in range(300)], "site string, x double, y double")
    stored = []

    def materialize(df):
        stored.append(session.materialize(df))
        return stored[-1]

    monkeypatch.setattr(clusters, "materialize", materialize)
    got = clusters.density_clusters(sites, "site", 500.0, 3)
    assert got.groupBy("close_sites", "core", "cluster_id").count().collect() == [(300, True, "s000", 300)]
    assert stored and all(df.count() <= 300 for df in stored)


def test_correlation_limits_agree_with_resampling(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=120)
    rows = [(i, float(a), float(a + r.normal()), 1.0, None if i % 2 else float(a)) for i, a in enumerate(x)]
    df = spark.createDataFrame(rows, "id int, a double, b double, flat double, half double")
    got = {(s["col_a"], s["col_b"]): s for s in correlation_limits(df, "id", ["a", "b", "flat", "half"]).collect()}
    again = {(s["col_a"], s["col_b"]): s for s in correlation_limits(df.orderBy(F.rand(1)).repartition(5), "id", ["a", "b", "flat", "half"]).collect()}
    assert {k: s["low"] for k, s in got.items()} == {k: s["low"] for k, s in again.items()}
    assert got["a", "flat"]["low"] is None and got["a", "half"]["low"] == pytest.approx(1) and got["a", "half"]["n"] == 60
    table = np.array([row[1:3] for row in rows])
    drawn = np.array([np.corrcoef(table[r.integers(0, 120, 120)].T)[0, 1] for _ in range(20_000)])
    low, high = got["a", "b"]["low"], got["a", "b"]["high"]
    assert 0.01 < (drawn <= low).mean() < 0.05 and 0.01 < (drawn >= high).mean() < 0.05


def test_area_jobs_return_a_row_for_each_site_and_pair(spark, sf001):
    clusters = areas.site_clusters_query(spark, sf001)
    assert clusters.columns == ["opa_account_num", "x", "y", "close_sites", "core", "cluster_id"]
    assert clusters.count() == report.property_universe_query(spark, sf001).select("opa_account_num").distinct().count()
    limits = areas.correlation_confidence_query(spark, sf001)
    assert limits.count() == 45 and limits.where("r IS NOT NULL AND NOT (low <= r AND r <= high)").count() == 0


def test_found_priorities_match_reference_sql(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same(report.property_report_found_priorities_query(spark, sf001), duck_sf001, reference_sql.PROPERTY_REPORT_FOUND_PRIORITIES_SQL)
    assert_same(report.property_report_found_priorities_query(spark, odd), duck_odd, reference_sql.PROPERTY_REPORT_FOUND_PRIORITIES_SQL)
    stored = spark.read.parquet(current(spark, output_path(spark, "property_report_found_priorities", run_key(sf001, report.DEFAULT))))
    usual = report.property_report_query(spark, sf001)
    assert set(usual.columns) <= set(stored.columns) and stored.select(usual.columns).exceptAll(usual).count() == 0


def test_any_number_of_priorities_and_labels_alike_but_for_case(spark):
    rows = [("1", f"label {i}") for i in range(150)] + [("1", "LABEL 7"), ("1", "Label_7"), ("1", "label 7")]
    counts = spark.createDataFrame(rows, "opa_account_num string, caseprioritydesc string").groupBy("opa_account_num", "caseprioritydesc").agg(F.count("*").alias("violations"))
    wide = report.report_with_found_priorities(spark.createDataFrame([("1", 153), ("2", 0)], "opa_account_num string, total_violations long"), counts)
    first, second = (r.asDict() for r in wide.orderBy("opa_account_num").collect())
    assert len(wide.columns) == 154 and first["label_7_3"] == 2 and sum(v for k, v in first.items() if k.lower().startswith("label")) == 153
    assert all(v == 0 for k, v in second.items() if k != "opa_account_num")
