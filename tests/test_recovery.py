"""Publishing that survives failed runs, and inputs and sessions that used to lose data."""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice

import pytest
from pyspark.sql import functions as F

from parcelwatch import session
from parcelwatch.functions.columns import parse_text_timestamp
from parcelwatch.operators.components import bipartite_components
from parcelwatch.operators.ranking import global_rank
from parcelwatch.plans import publish, report
from parcelwatch.plans.outputs import run_key
from parcelwatch.sinks.files import read_csv_text
from parcelwatch.sinks.pointer import current
from parcelwatch.sources.remote import CitySqlReader, IdRange
from parcelwatch.sources.tables import SCHEMAS


def test_failed_refresh_leaves_published_files(spark, sf0001, tmp_path, monkeypatch):
    first = publish.weekly_refresh(spark, sf0001, str(tmp_path))
    folder = current(spark, str(tmp_path))
    monkeypatch.setattr(publish, "publish_geojson", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish.weekly_refresh(spark, sf0001, str(tmp_path))
    assert current(spark, str(tmp_path)) == folder
    assert read_csv_text(spark, f"{folder}/csv", first.columns).count() == first.count()
    monkeypatch.undo()
    publish.weekly_refresh(spark, sf0001, str(tmp_path))
    assert current(spark, str(tmp_path)) != folder


def test_repeated_runs_keep_one_set_of_files_besides_the_current(spark, sf0001, tmp_path):
    rows = publish.weekly_refresh(spark, sf0001, str(tmp_path)).count()
    for _ in range(3):
        publish.weekly_refresh(spark, sf0001, str(tmp_path))
        assert read_csv_text(spark, f"{current(spark, str(tmp_path))}/csv", ["a"]).count() == rows
    assert {p.name for p in tmp_path.iterdir() if p.is_dir()} == {"a", "b", "snapshots"}


def test_csv_keeps_every_text_value(spark, sf001):
    rows = report.property_report_query(spark, sf001)
    back = publish.property_report_csv_query(spark, sf001)
    texts = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    assert rows.where(" OR ".join(f"`{c}` != trim(`{c}`)" for c in texts)).count() > 0
    assert rows.select(texts).exceptAll(back.select(texts)).count() == 0


def capped_service(url: str, sql: str) -> dict:
    """A made-up service of ids 1 to 1,000, each 30th of them 70 times, that never answers with more than 30 rows."""
    bound = {sign: int(n) for sign, n in re.findall(r"(<=|>|=) (-?\d+)", sql)}
    first, last = (bound["="], bound["="]) if "=" in bound else (bound[">"] + 1, bound["<="])
    skipped = int((re.search(r"OFFSET (\d+)", sql) or [0, 0])[1])
    ids = (i for i in range(max(first, 1), min(last, 1000) + 1) for _ in range(1 if i % 30 else 70))
    return {"rows": [{"cartodb_id": i} for i in islice(ids, skipped, skipped + 30)]}


def test_short_pages_do_not_end_a_remote_table():
    table = "complaints"
    reader = CitySqlReader({"url": "x", "table": table, "page_size": "500", "transport": f"{__name__}:capped_service"}, SCHEMAS[table])
    assert Counter(row[0] for row in reader.read(IdRange(1, 1000))) == {i: 1 if i % 30 else 70 for i in range(1, 1001)}


def test_ranks_stay_unique_with_more_columns(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("key"), F.rand(3).alias("payload"), "id")
    ranks = global_rank(rows, [F.col("key")]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (2_000_000, 1, 2_000_000)


def test_impossible_seconds_are_no_timestamp(spark):
    row = spark.range(1).select(parse_text_timestamp(F.lit("2022-01-01T10:20:60")), parse_text_timestamp(F.lit("2022-01-01T10:20:59"))).first()
    assert row[0] is None and row[1] is not None


def test_long_chain_of_owners_is_one_group(spark):
    links = spark.range(300).select(F.explode(F.array(F.struct("id", F.col("id").alias("name")), F.struct("id", (F.col("id") + 1).alias("name")))).alias("x")).select("x.*")
    groups = bipartite_components(links, "id", "name")
    assert groups.count() == 300 and {r["component"] for r in groups.select("component").distinct().collect()} == {0}


def test_folders_do_not_move(spark):
    assert len({session.output_root(spark) for _ in range(3)}) == 1
    assert run_key("s3a://bucket/city") == run_key("s3a://bucket/city/")
