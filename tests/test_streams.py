"""Streaming jobs fed table files in an unfavourable order end where the batch jobs do.

The whole tables are cut into id ranges and delivered as files: requests
before the complaints that name them (complaints arrive in descending id
order), and one complaint file delivered twice. Every row is delivered.
"""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelwatch.plans.complaints import complaint_311_share_query
from parcelwatch.sources.tables import read_table
from parcelwatch.streaming import jobs
from parcelwatch.streaming.sink import CHANGELOG, ROCKSDB_PROVIDER, STATE_PROVIDER, read_arrivals, run_stream, use_disk_state
from tests.compare import spark_rows


def _ranges(df, parts: int) -> list:
    lo, hi = df.agg(F.min("cartodb_id"), F.max("cartodb_id")).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col("cartodb_id") >= lo + i * step) & (F.col("cartodb_id") < lo + (i + 1) * step))
            for i in range(parts)]


def _deliver(parts, folder: str) -> None:
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_share_stream_equals_the_batch_share_whatever_arrives_first(spark, sf0001, tmp_path):
    complaints = read_table(spark, sf0001, "complaints")
    requests = read_table(spark, sf0001, "public_cases_fc")
    complaint_dir, request_dir = str(tmp_path / "complaints"), str(tmp_path / "requests")
    complaint_parts = list(reversed(_ranges(complaints, 3)))
    _deliver([*complaint_parts, complaint_parts[1]], complaint_dir)
    _deliver(_ranges(requests, 2), request_dir)

    licenses = read_table(spark, sf0001, "business_licenses")
    work = str(tmp_path / "work")
    streamed = jobs.complaint_311_share_stream(spark, licenses, complaint_dir, request_dir, work, buckets=4)
    expected = spark_rows(complaint_311_share_query(spark, sf0001))
    assert spark_rows(streamed) == expected and len(expected) > 0
    again = jobs.complaint_311_share_stream(spark, licenses, complaint_dir, request_dir, work, buckets=4)
    assert spark_rows(again) == expected


def test_a_backlog_is_taken_in_few_batches(spark, tmp_path):
    rows = spark.range(9).select(F.col("id").alias("cartodb_id"), F.lit("1").alias("opa_account_num"))
    rows.repartitionByRange(9, "cartodb_id").write.parquet(str(tmp_path / "complaints"))
    seen = []
    run_stream(read_arrivals(spark, str(tmp_path / "complaints"), "complaints"), lambda batch, i: seen.append(batch.count()), str(tmp_path / "work"))
    assert sum(seen) == 9 and len(seen) <= 4


def test_batches_of_a_stream_with_state_are_stored_before_their_use(spark, tmp_path):
    spark.range(3).select(F.col("id").alias("cartodb_id"), F.lit("1").alias("opa_account_num")).coalesce(1).write.parquet(str(tmp_path / "complaints"))
    counts = read_arrivals(spark, str(tmp_path / "complaints"), "complaints").groupBy("opa_account_num").count()
    seen = []
    run_stream(counts, lambda batch, i: seen.append((batch.inputFiles(), batch.collect())), str(tmp_path / "work"), output_mode="update")
    assert [rows for _, rows in seen] == [[("1", 3)]] and all("staging" in f for files, _ in seen for f in files) and seen[0][0]


def test_alerts_survive_a_stop_within_a_batch(spark, sf0001, tmp_path, monkeypatch):
    complaints, licenses = (read_table(spark, sf0001, t) for t in ("complaints", "business_licenses"))
    _deliver(_ranges(complaints, 2), str(tmp_path / "complaints"))
    work = str(tmp_path / "work")
    upsert_batches = jobs.upsert_batches

    def stops_halfway(*args):
        def write(batch, batch_id):
            upsert_batches(*args)(batch.where(F.xxhash64("opa_account_num") % 2 == 0), batch_id)
            raise RuntimeError("stopped")
        return write

    monkeypatch.setattr(jobs, "upsert_batches", stops_halfway)
    with pytest.raises(StreamingQueryException):
        jobs.indicator_alerts(spark, licenses, str(tmp_path / "complaints"), work)
    monkeypatch.undo()
    alerts = jobs.indicator_alerts(spark, licenses, str(tmp_path / "complaints"), work)
    accounts = sorted(r[0] for r in alerts.select("opa_account_num").collect())
    logged = spark.read.parquet(f"{work}/alerts").select("opa_account_num").collect()
    assert sorted(r[0] for r in logged) == accounts and len(accounts) > 1


def test_stateful_streams_default_to_disk_state_but_keep_a_chosen_store(spark):
    saved = {k: spark.conf.get(k, None) for k in (STATE_PROVIDER, CHANGELOG)}
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        for k in saved:
            spark.conf.unset(k)
        use_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER
        assert spark.conf.get(CHANGELOG) == "true"
        spark.conf.set(STATE_PROVIDER, hdfs)
        use_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == hdfs
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_state_is_not_split_by_a_large_number_of_shuffle_partitions(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).dropDuplicates(["id"])
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []
    many = 3 * max(32, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        run_stream(rows, lambda batch, _: seen.append(batch.count()), str(tmp_path / "checkpoint"), output_mode="update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(many)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(seen) == 100
    assert len([x for x in (tmp_path / "checkpoint" / "state" / "0").iterdir() if x.name.isdigit()]) < many
