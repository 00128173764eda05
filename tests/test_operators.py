"""Operators on small built rows, each checked against a brute-force version or exact values."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.functions.columns import parse_text_timestamp, whole_days
from parcelwatch.functions.geo import point_in_rings, point_wkt, to_web_mercator
from parcelwatch.operators import spatial
from parcelwatch.operators.aggregates import exact_median, latest_per_key, ordered_concat
from parcelwatch.operators.components import bipartite_components
from parcelwatch.operators.ranking import global_rank
from parcelwatch.operators.spatial import assign_area
from parcelwatch.operators.stats import least_squares, pairwise_correlations
from parcelwatch.operators.upsert import read_buckets, read_upserted, upsert_latest
from parcelwatch.session import fresh_path
from parcelwatch.sources.tables import RINGS


def test_text_timestamps(spark):
    texts = ["2021-03-04T05:06:07", "0000-00-00T00:00:00", None, "2021-02-30T00:00:00", "", "2021-03-04 05:06:07",
             "2024-02-29T23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_timestamp("t")).collect()]
    assert got == [dt.datetime(2021, 3, 4, 5, 6, 7), None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_whole_days_round_toward_minus_infinity(spark):
    hour = 3_600_000_000
    df = spark.createDataFrame([(-12 * hour,), (0,), (47 * hour,), (-24 * hour,)], "m bigint")
    assert [r[0] for r in df.select(whole_days("m")).collect()] == [-1, 0, 1, -1]


SQUARE = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]
HOLED = SQUARE + [[(1.0, 1.0), (1.0, 3.0), (3.0, 3.0), (3.0, 1.0), (1.0, 1.0)]]


@pytest.mark.parametrize("rings,x,y,inside", [
    (SQUARE, 1, 1, True), (SQUARE, 0, 1, True), (SQUARE, 1, 0, True),
    (SQUARE, 5, 1, False), (SQUARE, 4, 1, False), (SQUARE, 1, 4, False),
    (HOLED, 2, 2, False), (HOLED, 0.5, 0.5, True),
])
def test_point_in_rings(spark, rings, x, y, inside):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                           T.StructField("rings", RINGS)])
    df = spark.createDataFrame([(float(x), float(y), rings)], schema)
    assert df.select(point_in_rings("x", "y", "rings")).first()[0] is inside


def test_web_mercator_and_wkt(spark):
    df = spark.createDataFrame([((-75.16, 39.95),), ((180.0, 0.0),), (None,)], "p struct<x:double,y:double>")
    got = df.select(to_web_mercator("p").alias("m"), point_wkt("p").alias("w")).collect()
    assert got[0]["m"]["x"] == pytest.approx(-8366772.928, abs=1e-3)
    assert got[0]["m"]["y"] == pytest.approx(4858679.074, abs=1e-3)
    assert got[1]["m"]["x"] == pytest.approx(20037508.343, abs=1e-3)
    assert got[1]["m"]["y"] == pytest.approx(0.0, abs=1e-6)
    assert got[2]["m"] is None and got[2]["w"] is None
    assert got[0]["w"] == "POINT (-75.16 39.95)"


def test_ordered_concat_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 5, "Ñame – long")],
                               "k string, o bigint, v string").repartition(3)
    got = dict(df.groupBy("k").agg(ordered_concat("v", "o").alias("s")).collect())
    assert got == {"a": "y, x, x", "b": "Ñame – long"}


def test_latest_per_key_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 5), i, f"v{i}") for i in range(400)]
    rows += [(None, 3, 1000, "null key")]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, v string").repartition(5)
    got = {r["k"]: (r["t"], r["id"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    want = {}
    for k, t, i, v in rows:
        if k not in want or (t, i) > want[k][:2]:
            want[k] = (t, i, v)
    assert got == want


def test_large_shapes_are_not_broadcast(spark, monkeypatch):
    areas = spark.createDataFrame([("a", SQUARE), ("b", HOLED)], T.StructType([T.StructField("geoid", T.StringType()), T.StructField("rings", RINGS)]))
    points = spark.createDataFrame([(0.5, 0.5), (9.0, 9.0)], "x double, y double")

    def plan_and_rows():
        placed = assign_area(points, areas, cell=1.0)
        return placed._jdf.queryExecution().optimizedPlan().toString(), sorted(map(tuple, placed.collect()))

    small, rows = plan_and_rows()
    monkeypatch.setattr(spatial, "MAX_BROADCAST_BYTES", 1000)
    large, same = plan_and_rows()
    assert "strategy=broadcast" in small and "strategy=broadcast" not in large
    assert rows == same == [(0.5, 0.5, "a"), (9.0, 9.0, None)]


def test_medians_do_not_depend_on_reused_exchanges(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("k"), F.floor(F.rand(5) * 100_000).alias("v"))
    want = {r["k"]: r["m"] for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["k"]: r["m"] for r in exact_median(rows, ["k"], "v", "m").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_sorted_order(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(f"acct{i:04d}", float(rnd.randint(0, 30))) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, m double")
    ranked = global_rank(df, [F.col("m").desc(), F.col("a").asc()], "rank", partitions=partitions)
    got = sorted((r["rank"], r["a"]) for r in ranked.collect())
    want = [(i + 1, a) for i, (a, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, o in edges:
        ra, ro = find(("a", a)), find(("o", o))
        if ra != ro:
            parent[ra] = ro
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("a", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"{rnd.randint(0, 60):03d}", f"OWNER {rnd.randint(0, 45)}") for _ in range(90)]
    edges += [(f"{i:03d}", f"CHAIN {i}") for i in range(100, 110)] + [(f"{i + 1:03d}", f"CHAIN {i}")
                                                                      for i in range(100, 110)]
    df = spark.createDataFrame(edges, "a string, o string")
    got = dict(bipartite_components(df, "a", "o", "g").collect())
    assert got == _union_find(edges)


def test_upsert_is_idempotent_and_keeps_newest(spark, tmp_path):
    path = str(tmp_path / "current")
    schema = "k bigint, t bigint, v string"
    first = spark.createDataFrame([(1, 5, "new"), (2, 1, "b1"), (3, 1, "c1")], schema)
    upsert_latest(first, path, ["k"], ["t"], buckets=4)
    late = spark.createDataFrame([(1, 2, "old"), (2, 7, "b2"), (4, 1, "d1"), (4, 1, "d1")], schema)
    once = sorted(map(tuple, upsert_latest(late, path, ["k"], ["t"], buckets=4).collect()))
    twice = sorted(map(tuple, upsert_latest(late, path, ["k"], ["t"], buckets=4).collect()))
    assert once == twice == [(1, 5, "new"), (2, 7, "b2"), (3, 1, "c1"), (4, 1, "d1")]


def test_upsert_writes_merged_rows_to_the_table_only(spark, tmp_path):
    path, schema = str(tmp_path / "current"), "k bigint, t bigint, v string"
    upsert_latest(spark.createDataFrame([(None, 1, "a"), (1, 1, None), (2, 3, "c")], schema), path, ["k"], ["t"], buckets=4)
    stored = Path(fresh_path(spark, "any").removeprefix("file:")).parent
    before = sorted(stored.iterdir())
    late = spark.createDataFrame([(None, 2, "b"), (None, 2, "b"), (1, 0, "x"), (2, None, "y"), (3, 1, "d"), (3, 1, "d")], schema)
    want = {(None, 2, "b"), (1, 1, None), (2, 3, "c"), (3, 1, "d")}
    rows = upsert_latest(late, path, ["k"], ["t"], buckets=4).collect()
    assert sorted(stored.iterdir()) == before and len(rows) == 4 and set(map(tuple, rows)) == want
    assert upsert_latest(late.limit(0), path, ["k"], ["t"], buckets=4).count() == 4

    fails = late.withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        upsert_latest(fails, path, ["k"], ["t"], buckets=4)
    assert set(map(tuple, read_upserted(spark, path, late.schema).collect())) == want


def test_upsert_writes_no_file_for_every_task_and_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(2000).select(F.col("id").alias("k"), F.lit(1).alias("t"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as within a stream's batches
    try:
        for batch in (df.where("k < 1500"), df.where("k >= 500")):
            table = upsert_latest(batch, path, ["k"], ["t"], buckets=4)
            assert len(table.inputFiles()) <= 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert table.count() == 2000


def test_upsert_bucketed_by_a_lookup_column_reads_back_only_matching_buckets(spark, tmp_path):
    path = str(tmp_path / "by_account")
    schema = "id bigint, account string, v bigint"
    rows = [(i, None if i % 11 == 0 else f"acct{i % 13}", i) for i in range(200)]
    rows += [(5, "acct5", 5), (7, "acct7", 7)]   # replayed rows
    df = spark.createDataFrame(rows, schema)
    upsert_latest(df.where(F.col("id") < 120), path, ["id"], ["id"], buckets=8, bucket_by=["account"])
    table = upsert_latest(df.where(F.col("id") >= 100), path, ["id"], ["id"], buckets=8, bucket_by=["account"])
    assert table.count() == 200
    folders = {p.name for p in (tmp_path / "by_account").iterdir() if p.name.startswith("_bucket=")}
    assert 1 < len(folders) <= 8
    lookup = spark.createDataFrame([("acct3",), ("acct12",), ("nobody",)], "account string")
    got = read_buckets(spark, path, df.schema, lookup, ["account"], 8).join(lookup, "account", "left_semi")
    expected = sorted(r for r in set(rows) if r[1] in {"acct3", "acct12"})
    assert sorted(map(tuple, got.select("id", "account", "v").collect())) == expected
    pruned = read_buckets(spark, path, df.schema, lookup, ["account"], 8)
    assert pruned.count() < 200
    empty = read_buckets(spark, str(tmp_path / "absent"), df.schema, lookup, ["account"], 8)
    assert empty.count() == 0


def test_assign_area_matches_brute_force(spark):
    schema = T.StructType([T.StructField("geoid", T.StringType()), T.StructField("rings", RINGS)])
    tiles = []
    for i in range(4):
        for j in range(3):
            x0, y0 = i * 0.01, j * 0.01
            ring = [(x0, y0), (x0 + 0.01, y0), (x0 + 0.01, y0 + 0.01), (x0, y0 + 0.01), (x0, y0)]
            rings = [ring]
            if (i, j) == (1, 1):
                rings.append([(x0 + 0.003, y0 + 0.003), (x0 + 0.003, y0 + 0.007), (x0 + 0.007, y0 + 0.007),
                              (x0 + 0.007, y0 + 0.003), (x0 + 0.003, y0 + 0.003)])
            tiles.append((f"T{i}{j}", rings))
    areas = spark.createDataFrame(tiles, schema)
    rnd = random.Random(11)
    pts = [(k, rnd.uniform(-0.005, 0.045), rnd.uniform(-0.005, 0.035)) for k in range(500)]
    pts.append((999, None, None))
    df = spark.createDataFrame(pts, "k bigint, x double, y double")
    got = {r["k"]: r["geoid"] for r in assign_area(df, areas, cell=0.004).collect()}

    def inside(x, y, rings):
        n = 0
        for ring in rings:
            for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
                if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                    n += 1
        return n % 2 == 1

    want = {}
    for k, x, y in pts:
        hits = [g for g, rings in tiles if x is not None and inside(x, y, rings)]
        want[k] = min(hits) if hits else None
    assert got == want


def test_pairwise_correlations_match_numpy(spark):
    rnd = np.random.default_rng(5)
    a = rnd.normal(size=40)
    b = 2 * a + rnd.normal(size=40)
    rows = [(float(x), float(y) if i % 7 else None, 3.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): (r["r"], r["n"]) for r in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    keep = [i for i in range(40) if i % 7]
    r_ab = np.corrcoef(a[keep], b[keep])[0, 1]
    assert got[("a", "b")][0] == pytest.approx(r_ab, rel=1e-9) and got[("a", "b")][1] == len(keep)
    assert got[("a", "c")] == (None, 40)
    assert got[("b", "c")] == (None, len(keep))


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(9)
    x = rnd.normal(size=(30, 2))
    y = 1.5 + x @ np.array([2.0, -0.5]) + rnd.normal(scale=0.1, size=30)
    rows = [(float(v), float(p), float(q)) for v, (p, q) in zip(y, x)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "y double, p double, q double")
    got = {r["term"]: (r["estimate"], r["n"]) for r in least_squares(df, "y", ["p", "q"], 5).collect()}
    design = np.column_stack([np.ones(30), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    for term, b in zip(["intercept", "p", "q"], beta):
        assert got[term][0] == pytest.approx(b, rel=1e-8) and got[term][1] == 30
    assert least_squares(df, "y", ["p", "q"], 100).count() == 0



def test_durations_ignore_the_session_time_zone(spark):
    from parcelwatch.functions.columns import elapsed_micros
    df = spark.createDataFrame([(dt.datetime(2022, 3, 12, 12), dt.datetime(2022, 3, 14, 12)),
                                (dt.datetime(1960, 1, 1, 0, 0, 1), dt.datetime(1960, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(elapsed_micros("a", "b")).collect()] == [172_800_000_000, -1_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exact_median_matches_numpy(spark):
    from parcelwatch.operators.aggregates import exact_median
    rnd = random.Random(13)
    rows = [(g, float(rnd.randint(-5, 40)) if rnd.random() > 0.1 else None) for g in "abcde" for _ in range(
        rnd.randint(1, 60))]
    rows += [("f", None), ("g", 2.0), ("h", 1.0), ("h", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = dict(exact_median(df, ["g"], "v").collect())
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = float(np.median(vals))
    assert got == want


def test_exact_median_splits_a_hot_group_over_slices(spark):
    from parcelwatch.operators.aggregates import exact_median
    rnd = random.Random(29)
    # One group holds most rows, so its values span many range slices.
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (3, 1, 2, 2)] + [(None, 7.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v", partitions=16).collect()}
    want = {g: float(np.median([v for k, v in rows if k == g])) for g in ("hot", "cold", None)}
    assert got == want


def test_discovered_priorities_are_bounded_and_sorted(spark, sf001):
    from parcelwatch.plans.enforcement import discovered_priorities
    from parcelwatch.sources.tables import read_table
    cfg = discovered_priorities(read_table(spark, sf001, "violations"))
    assert list(cfg.priorities) == sorted(cfg.priorities) and len(cfg.priorities) >= 1
    with pytest.raises(ValueError):
        discovered_priorities(read_table(spark, sf001, "violations"), max_labels=1)
