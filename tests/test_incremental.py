"""The refreshed report equals a full one on rows with nulls and repeats, and reads each large table once."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelwatch.plans.incremental import RunTables, account_digests, refresh_report
from parcelwatch.plans.report import ReportInputs, property_report_query
from parcelwatch.sinks.pointer import current
from parcelwatch.sources.tables import CITY_TABLES, CityTables, table_path
from tests.compare import spark_rows


def test_refresh_with_null_and_repeated_rows_equals_a_full_report(spark, sf0001, tmp_path):
    tables, changed, folder = CityTables(spark, sf0001), str(tmp_path / "changed"), str(tmp_path / "out")
    for name in CITY_TABLES:
        rows, row = tables[name], F.col("cartodb_id")
        if name in ("case_investigations", "violations"):
            # made up for the test: some rows come twice, some have no account or priority
            rows = rows.unionByName(rows.where(row % 40 == 1)).withColumn("opa_account_num", F.when(row % 40 != 2, F.col("opa_account_num")))
        if name == "violations":
            rows = rows.withColumn("caseprioritydesc", F.when(row % 40 != 3, F.col("caseprioritydesc")))
        rows.write.parquet(table_path(changed, name))
    assert spark_rows(refresh_report(tables, folder)) == spark_rows(property_report_query(spark, sf0001))
    assert spark_rows(refresh_report(CityTables(spark, changed), folder)) == spark_rows(property_report_query(spark, changed))
    run = current(spark, folder)
    recomputed = spark.read.parquet(f"{run}/recomputed")
    assert 0 < recomputed.count() == recomputed.distinct().count() < spark.read.parquet(f"{run}/digests").count()


def test_digests_and_report_share_one_read_of_the_large_tables(spark, sf0001):
    tables = RunTables(CityTables(spark, sf0001))
    report = ReportInputs(tables, investigations=tables.investigation_counts, violations=tables.violation_counts).report()
    files = {*account_digests(tables).inputFiles(), *report.inputFiles()}
    assert files and not [f for f in files for t in ("public_cases_fc", "case_investigations", "violations") if f"{t}.parquet" in f]
