"""Published files read back exactly; snapshots replace only their own date; plans stay JVM-side."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT
from parcelwatch.plans import licenses, publish, report
from parcelwatch.sinks.files import read_csv_text, write_csv, write_geojson
from parcelwatch.sources.geojson import read_geojson


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    rows = [("a,b", 'say "hi"', (1.5, -2.25), 3), ("line\nbreak", None, None, None), ("", "Ñoño – ok", (0.1, 0.2), 0)]
    df = spark.createDataFrame(rows, "s string, t string, geometry struct<x:double,y:double>, n bigint")
    path = str(tmp_path / "csv")
    write_csv(df, path, {"s": "S label"})
    header = open(sorted(glob.glob(f"{path}/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "S label,t,geometry,n"
    back = sorted(map(tuple, read_csv_text(spark, path, ["s", "t", "geometry", "n"]).collect()), key=repr)
    want = sorted([("a,b", 'say "hi"', "POINT (1.5 -2.25)", "3"), ("line\nbreak", None, None, None),
                   (None, "Ñoño – ok", "POINT (0.1 0.2)", "0")], key=repr)
    assert back == want
    parsed = []
    for f in glob.glob(f"{path}/part-*.csv"):
        with open(f, newline="", encoding="utf-8") as fh:
            parsed += list(csv.reader(fh))[1:]
    assert sorted(parsed) == sorted([["a,b", 'say "hi"', "POINT (1.5 -2.25)", "3"], ["line\nbreak", "", "", ""],
                                     ['', "Ñoño – ok", "POINT (0.1 0.2)", "0"]])


def test_geojson_files_are_labelled_collections(spark, tmp_path):
    rows = [(i, f"name {i}", (float(i), float(-i)) if i % 3 else None) for i in range(25)]
    df = spark.createDataFrame(rows, "id bigint, name string, geometry struct<x:double,y:double>")
    path = str(tmp_path / "gj")
    shards = write_geojson(df, path, 3857, features_per_file=10)
    files = glob.glob(f"{path}/shard=*/part-*")
    assert shards == 3 and len([f for f in files if os.path.getsize(f)]) <= 3
    total = 0
    for f in files:
        for line in open(f, encoding="utf-8"):
            doc = json.loads(line)
            assert doc["type"] == "FeatureCollection"
            assert doc["crs"]["properties"]["name"] == "urn:ogc:def:crs:EPSG::3857"
            total += len(doc["features"])
    assert total == 25
    back = read_geojson(spark, path, df.drop("geometry").schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_report_has_original_labels(spark, sf0001):
    out = publish.property_report_csv_query(spark, sf0001)
    first = out.inputFiles()[0].removeprefix("file:")
    header = open(first, encoding="utf-8").readline().strip().split(",")
    assert "Hazardous Materials_Active" in header and "IMMINENTLY DANGEROUS" in header
    assert out.columns == report.report_columns(DEFAULT)
    assert out.count() == report.property_report_query(spark, sf0001).count()


def test_snapshot_rerun_replaces_only_its_date(spark, sf0001, tmp_path):
    path = str(tmp_path / "snapshots")
    rep = report.build_report(spark, sf0001)
    older = publish.store_snapshot(rep.limit(5), path, dt.date(2024, 12, 25))
    n_older = older.count()
    first = publish.store_snapshot(rep, path, dt.date(2025, 1, 1)).count()
    again = publish.store_snapshot(rep, path, dt.date(2025, 1, 1)).count()
    counts = dict(spark.read.parquet(path).groupBy("snapshot_date").count().collect())
    assert first == again == rep.count()
    assert counts == {dt.date(2024, 12, 25): n_older, dt.date(2025, 1, 1): first}


def test_snapshot_changes_between_built_reports(spark):
    cols = "opa_account_num string, Active bigint, perc_311 double"
    before = spark.createDataFrame([("A", 1, 10.0), ("A", 1, 10.0), ("B", 2, None), ("C", 0, 1.0)], cols)
    after = spark.createDataFrame([("A", 1, 10.0), ("B", 2, 5.0), ("D", 3, None)], cols)
    got = sorted(map(tuple, publish.snapshot_changes(before, after, ["Active", "perc_311"]).collect()), key=repr)
    assert got == sorted([
        ("B", "perc_311", None, 5.0, "changed"),
        ("C", "Active", 0.0, None, "removed"), ("C", "perc_311", 1.0, None, "removed"),
        ("D", "Active", None, 3.0, "added"), ("D", "perc_311", None, None, "added"),
    ], key=repr)


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_on_the_jvm(spark, sf0001):
    plan = _plan(report.build_report(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_license_filters_reach_the_scan(spark, sf0001):
    plan = _plan(licenses.license_extract_query(spark, sf0001))
    assert "PushedFilters: [In(licensetype" in plan or "In(licensetype" in plan
    assert "GreaterThanOrEqual(mostrecentissuedate" in plan
    pruned = _plan(licenses.license_extract_query(spark, sf0001).select("opa_account_num"))
    assert "ReadSchema: struct<opa_account_num:string" in pruned and "rentalcategory" not in pruned.split(
        "ReadSchema")[1].split("\n")[0]


def test_complaint_date_text_filter_reaches_the_scan(spark, sf0001):
    from parcelwatch.plans import complaints
    plan = _plan(complaints.complaint_extract_query(spark, sf0001).select(F.col("cartodb_id")))
    assert "GreaterThanOrEqual(complaintdate,2021-01-02)" in plan
