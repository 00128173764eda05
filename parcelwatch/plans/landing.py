"""Landing delivered pages into clean current tables, and validating the deliveries.

Deliveries repeat rows and resend changed versions. These jobs turn them
into tables with one row per key, set malformed rows aside, and count dirty
rows for the run log. Every write is an idempotent keyed upsert, so a rerun
or a restart after a failure leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import count_where, parse_text_timestamp, text_is_bad_timestamp
from parcelwatch.operators.aggregates import latest_per_key
from parcelwatch.operators.joins import left_join_nullable_key
from parcelwatch.operators.upsert import DEFAULT_BUCKETS, upsert_latest
from parcelwatch.plans.enforcement import violations_current
from parcelwatch.plans.outputs import run_key
from parcelwatch.session import output_path
from parcelwatch.sources.tables import CityTables

CURRENT_REQUEST_COLUMNS = ("service_request_id", "cartodb_id", "status", "service_name", "requested_datetime",
                           "updated_datetime", "closed_datetime", "address", "geometry")

LANDED_COMPLAINT_COLUMNS = ("cartodb_id", "objectid", "complaintnumber", "complaintdate", "complaintcode",
                            "complaintcodename", "complaintstatus", "complaintresolution",
                            "complaintresolution_date", "initialinvestigation_date", "ticket_num_311",
                            "opa_account_num", "opa_owner", "address", "zip", "systemofrecord",
                            "council_district", "posse_jobid", "geometry")

DATE_TEXT_COLUMNS = ("complaintdate", "initialinvestigation_date", "complaintresolution_date")

REQUEST_ORDER = ("updated_datetime", "cartodb_id")


def service_requests_current(requests: DataFrame) -> DataFrame:
    """One row per request: latest ``updated_datetime``, ties to the largest ``cartodb_id``."""
    return latest_per_key(requests.select(*CURRENT_REQUEST_COLUMNS), ["service_request_id"], list(REQUEST_ORDER))


def failing_date_column(complaints: DataFrame) -> DataFrame:
    """Adds ``bad_column``: the first date text that is missing (filing date) or unparseable."""
    bad = (F.when(parse_text_timestamp("complaintdate").isNull(), F.lit("complaintdate"))
           .when(text_is_bad_timestamp("initialinvestigation_date"), F.lit("initialinvestigation_date"))
           .when(text_is_bad_timestamp("complaintresolution_date"), F.lit("complaintresolution_date")))
    return complaints.withColumn("bad_column", bad)


def clean_complaints(checked: DataFrame) -> DataFrame:
    parsed = {c: parse_text_timestamp(c) for c in DATE_TEXT_COLUMNS}
    return (checked.where(F.col("bad_column").isNull()).withColumns(parsed)
            .select(*LANDED_COMPLAINT_COLUMNS))


def quarantined_complaints(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("bad_column").isNotNull()).select(*LANDED_COMPLAINT_COLUMNS, "bad_column")


def land_complaints(complaints: DataFrame, clean_path: str, quarantine_path: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upserts clean complaints (one row per cartodb_id) and quarantined ones; returns the clean table."""
    checked = failing_date_column(complaints)
    upsert_latest(quarantined_complaints(checked), quarantine_path, ["cartodb_id"], ["cartodb_id"], buckets)
    return upsert_latest(clean_complaints(checked), clean_path, ["cartodb_id"], ["cartodb_id"], buckets)


def duplicate_request_audit(requests: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with their version count, statuses and update span."""
    agg = requests.groupBy("service_request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("status").alias("statuses"),
        F.min("updated_datetime").alias("first_update"),
        F.max("updated_datetime").alias("last_update"),
    )
    return agg.where(F.col("copies") > 1)


def _row_checks(table: str, df: DataFrame, checks: dict) -> DataFrame:
    counts = df.agg(*[expr.cast("bigint").alias(name) for name, expr in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {pairs}) AS (check, rows)")


def _null_count(c: str):
    return count_where(F.col(c).isNull())


def data_quality_counts(tables: CityTables) -> DataFrame:
    """Dirty-row counts per (table, check) over the whole tables; one aggregation per table."""
    parts = [
        _row_checks("business_licenses", tables.business_licenses, {
            "null_account": _null_count("opa_account_num"), "null_geometry": _null_count("geometry"),
            "retired_parcel": count_where(F.col("parcel_id_num") == "RETIRED")}),
        _row_checks("public_cases_fc", tables.public_cases_fc, {
            "repeated_request": F.count(F.lit(1)) - F.countDistinct("service_request_id")}),
        _row_checks("complaints", tables.complaints, {
            "repeated_row": F.count(F.lit(1)) - F.countDistinct("cartodb_id"),
            "null_account": _null_count("opa_account_num"),
            "bad_date_text": count_where(text_is_bad_timestamp("complaintdate")
                                         | text_is_bad_timestamp("initialinvestigation_date")
                                         | text_is_bad_timestamp("complaintresolution_date"))}),
        _row_checks("case_investigations", tables.case_investigations, {
            "null_account": _null_count("opa_account_num"), "null_completed": _null_count("investigationcompleted")}),
        _row_checks("violations", tables.violations, {
            "null_account": _null_count("opa_account_num"), "null_created": _null_count("casecreateddate"),
            "null_priority": _null_count("caseprioritydesc")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_run_log(counts: DataFrame, path: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Stores the counts under the run date; a rerun for the date replaces only that date."""
    (counts.withColumn("run_date", F.lit(cfg.as_of)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    spark = counts.sparkSession
    return (spark.read.parquet(path).where(F.col("run_date") == F.lit(cfg.as_of))
            .select("table_name", "check", "rows"))


# Runnable jobs over a folder of city tables.

def service_requests_current_query(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upserts every delivered version into the current request table and returns it."""
    path = output_path(spark, "service_requests_current", run_key(tables_dir))
    rows = CityTables(spark, tables_dir).public_cases_fc.select(*CURRENT_REQUEST_COLUMNS)
    return upsert_latest(rows, path, ["service_request_id"], list(REQUEST_ORDER), buckets)


def violations_current_query(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upserts every delivered violation record into the current violation table and returns it."""
    path = output_path(spark, "violations_current", run_key(tables_dir))
    rows = violations_current(CityTables(spark, tables_dir).violations)
    return upsert_latest(rows, path, ["violationnumber"], ["cartodb_id"], buckets)


def complaints_landing_query(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    key = run_key(tables_dir)
    return land_complaints(CityTables(spark, tables_dir).complaints,
                           output_path(spark, "complaints_landing", key, "clean"),
                           output_path(spark, "complaints_landing", key, "quarantine"), buckets)


def duplicate_request_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_request_audit(CityTables(spark, tables_dir).public_cases_fc)


def data_quality_counts_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    path = output_path(spark, "data_quality_log", run_key(tables_dir))
    return write_run_log(data_quality_counts(CityTables(spark, tables_dir)), path, cfg)


ACCOUNT_TABLES = ("business_licenses", "complaints", "case_investigations", "violations")


def plain_address(address: Column | str) -> Column:
    """An address in upper case with single blanks between words; null if nothing is left."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(address, r"\s+", " "))), F.lit(""))


def missing_account_recovery(tables: CityTables) -> DataFrame:
    """The account, by address, of each record that came without one and of each service request.

    An address that several accounts carry is reported with their number and no account, so nothing is
    guessed. Only accounts of nine digits count. Repeated deliveries of a complaint are one row.
    """
    known = reduce(DataFrame.unionByName, (
        tables[name].where(F.col("opa_account_num").rlike("^[0-9]{9}$")).select(plain_address("address").alias("place"), "opa_account_num")
        for name in ACCOUNT_TABLES))
    # repeats go first, so an address with very many records is a few rows when it is looked at
    by_place = known.where(F.col("place").isNotNull()).distinct().groupBy("place").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("opa_account_num").alias("account"))
    lacking = F.col("opa_account_num").isNull() | ~F.col("opa_account_num").rlike(r"\S")

    def to_complete(name: str) -> DataFrame:
        rows = tables[name] if name == "public_cases_fc" else tables[name].where(lacking)
        rows = rows.dropDuplicates(["cartodb_id"]) if name == "complaints" else rows
        return rows.select(F.lit(name).alias("table_name"), "cartodb_id", plain_address("address").alias("address_key"))

    rows = reduce(DataFrame.unionByName, map(to_complete, ("public_cases_fc", *ACCOUNT_TABLES)))
    found = left_join_nullable_key(rows, by_place, "address_key", "place", ["accounts", "account"])
    return found.select("table_name", "cartodb_id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                        F.when(F.col("accounts") == 1, F.col("account")).alias("opa_account_num"))


def missing_account_recovery_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_account_recovery(CityTables(spark, tables_dir))
