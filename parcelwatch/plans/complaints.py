"""Complaint pipelines: the cohort of properties, their complaints, and response times.

The cohort is every licensed account plus every unlicensed account with an
indicator complaint. Complaint measures are computed in one fused
aggregation: service requests are first counted per request id, so joining
them to complaints keeps one row per complaint and never multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import (
    MICROS_PER_DAY, count_where, days_until, elapsed_micros, month_start, parse_text_timestamp,
    percent, presence_flag, ts_literal,
)
from parcelwatch.operators.aggregates import exact_median
from parcelwatch.operators.joins import left_join_nullable_key
from parcelwatch.operators.ranking import global_rank
from parcelwatch.plans import licenses as lic
from parcelwatch.session import materialize as _materialize
from parcelwatch.sources.tables import CityTables

COMPLAINT_COLUMNS = ("cartodb_id", "opa_account_num", "opa_owner", "address", "complaintcodename",
                     "ticket_num_311", "complaintdate", "initialinvestigation_date",
                     "complaintresolution_date", "geometry")


def service_request_extract(requests: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Recent requests of the listed services; every delivered version is kept."""
    return requests.where(
        F.col("service_name").isin(*cfg.service_names)
        & (F.col("requested_datetime") >= ts_literal(cfg.lookback_start))
    ).select("cartodb_id", "service_request_id",
             F.col("service_request_id").cast("string").alias("request_id_text"),
             "service_name", "requested_datetime")


def complaint_extract_rows(complaints: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Recent complaints with a code not on the excluded list, dates parsed; copies still present.

    The date filter is stated twice: as text, which Parquet can push down and
    which every qualifying row satisfies (the text is fixed-width ISO), and on
    the parsed timestamp, which is the real test.
    """
    start = cfg.lookback_start
    scanned = complaints.where(
        (F.col("complaintdate") >= F.lit(start.strftime("%Y-%m-%d")))
        & F.col("complaintcodename").isNotNull()
        & ~F.col("complaintcodename").isin(*cfg.excluded_codes)
    )
    return scanned.select(
        "cartodb_id", "opa_account_num", "opa_owner", "address", "complaintcodename", "ticket_num_311",
        parse_text_timestamp("complaintdate").alias("complaintdate"),
        parse_text_timestamp("initialinvestigation_date").alias("initialinvestigation_date"),
        parse_text_timestamp("complaintresolution_date").alias("complaintresolution_date"),
        "geometry",
    ).where(F.col("complaintdate") >= ts_literal(start))


def complaint_extract(complaints: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The complaint extract with repeated deliveries (same cartodb_id) kept once."""
    return complaint_extract_rows(complaints, cfg).dropDuplicates(["cartodb_id"])


def licensed_accounts(license_rows: DataFrame) -> DataFrame:
    return license_rows.where(F.col("opa_account_num").isNotNull()).select("opa_account_num").distinct()


def cohort_accounts(license_rows: DataFrame, complaint_rows: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """(account, kind): licensed accounts, plus flagged unlicensed accounts with an indicator complaint."""
    licensed = licensed_accounts(license_rows)
    flagged = (complaint_rows.where(F.col("opa_account_num").isNotNull()
                                    & F.col("complaintcodename").isin(*cfg.indicator_codes))
               .select("opa_account_num").distinct()
               .join(licensed, "opa_account_num", "left_anti"))
    return (licensed.withColumn("kind", F.lit("licensed"))
            .unionByName(flagged.withColumn("kind", F.lit("flagged"))))


def unlicensed_properties(complaint_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each distinct (owner, address, location) in any complaint of a flagged account."""
    flagged = cohort.where(F.col("kind") == "flagged").select("opa_account_num")
    return (complaint_rows.join(flagged, "opa_account_num", "left_semi")
            .select("opa_account_num", "opa_owner", "address", "geometry").distinct())


def cohort_complaints(complaint_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Complaints at a cohort account; null accounts never qualify."""
    return complaint_rows.join(cohort.select("opa_account_num"), "opa_account_num", "left_semi").select(
        *COMPLAINT_COLUMNS)


def complaint_311_link(cohort_rows: DataFrame, request_rows: DataFrame) -> DataFrame:
    """One row per (complaint, matching request row); unmatched complaints once, called 'F'."""
    left = cohort_rows.select(F.col("cartodb_id").alias("complaint_id"), "opa_account_num", "ticket_num_311")
    right = request_rows.select("request_id_text", F.col("cartodb_id").alias("request_row_id"))
    linked = left_join_nullable_key(left, right, "ticket_num_311", "request_id_text", ["request_row_id"])
    return linked.select("complaint_id", "opa_account_num", "ticket_num_311", "request_row_id",
                         presence_flag("request_row_id", "T", "F").alias("called"))


def with_request_versions(cohort_rows: DataFrame, request_rows: DataFrame) -> DataFrame:
    """Adds ``_versions``: how many extracted request rows the complaint's ticket names (null if none).

    Requests are counted per id before the join, so each complaint stays one
    row however many versions of its request were delivered.
    """
    versions = request_rows.groupBy("request_id_text").agg(F.count(F.lit(1)).alias("_versions"))
    return left_join_nullable_key(cohort_rows, versions, "ticket_num_311", "request_id_text", ["_versions"])


def _exact_mean_parts(micros: Column, name: str) -> list[Column]:
    """Exact sum (as decimal) and count of a duration, for a mean without rounding drift."""
    return [F.sum(micros.cast("decimal(38,0)")).alias(f"_{name}_sum"), F.count(micros).alias(f"_{name}_n")]


def _mean_days(name: str) -> Column:
    s, n = F.col(f"_{name}_sum"), F.col(f"_{name}_n")
    return F.when(n > 0, (s / n).cast("double") / F.lit(float(MICROS_PER_DAY)))


def _mean_whole_days(name: str) -> Column:
    """Floor of sum / (n * one day), in exact integer arithmetic."""
    s, n = F.col(f"_{name}_sum"), F.col(f"_{name}_n")
    denom = n.cast("decimal(38,0)") * F.lit(MICROS_PER_DAY).cast("decimal(38,0)")
    q = F.when(n > 0, F.expr(f"`_{name}_sum` div (cast(`_{name}_n` as decimal(38,0)) * {MICROS_PER_DAY})"))
    return F.when(s - q * denom < 0, q - 1).otherwise(q).cast("bigint")


def _investigation_delay() -> Column:
    inv, filed = F.col("initialinvestigation_date"), F.col("complaintdate")
    return F.when(inv >= filed, elapsed_micros(filed, inv))


def _resolution_time() -> Column:
    return elapsed_micros("complaintdate", "complaintresolution_date")


def complaint_measures(cohort_rows: DataFrame, request_rows: DataFrame) -> DataFrame:
    """All complaint measures per account in a single aggregation, with exact mean parts."""
    rows = with_request_versions(cohort_rows, request_rows)
    versions = F.col("_versions")
    return rows.groupBy("opa_account_num").agg(
        F.sum(F.coalesce(versions, F.lit(1))).cast("bigint").alias("number_complaints"),
        F.sum(F.coalesce(versions, F.lit(0))).cast("bigint").alias("_called"),
        count_where(F.col("initialinvestigation_date").isNull()).alias("no_investigation"),
        count_where(F.col("initialinvestigation_date") >= F.col("complaintdate")).alias("number_complaints_investigated"),
        *_exact_mean_parts(_investigation_delay(), "inv"),
        count_where(F.col("complaintresolution_date").isNotNull()).alias("number_complaints_resolved"),
        count_where(F.col("complaintresolution_date").isNull()).alias("no_resolution"),
        *_exact_mean_parts(_resolution_time(), "res"),
    )


def complaint_311_share(cohort_rows: DataFrame, request_rows: DataFrame) -> DataFrame:
    m = complaint_measures(cohort_rows, request_rows)
    return m.select("opa_account_num", "number_complaints",
                    percent("_called", "number_complaints").alias("perc_311"))


def investigation_timeliness(cohort_rows: DataFrame) -> DataFrame:
    """Uninvestigated and investigated complaints and the mean days to first investigation."""
    agg = cohort_rows.groupBy("opa_account_num").agg(
        count_where(F.col("initialinvestigation_date").isNull()).alias("no_investigation"),
        count_where(F.col("initialinvestigation_date") >= F.col("complaintdate")).alias("number_complaints_investigated"),
        *_exact_mean_parts(_investigation_delay(), "inv"),
    )
    return agg.select("opa_account_num", "no_investigation", "number_complaints_investigated",
                      _mean_days("inv").alias("mean_days_to_investigation"))


def resolution_timeliness(cohort_rows: DataFrame) -> DataFrame:
    """Resolved and unresolved complaints and the mean days to resolution, negatives included."""
    agg = cohort_rows.groupBy("opa_account_num").agg(
        count_where(F.col("complaintresolution_date").isNotNull()).alias("number_complaints_resolved"),
        count_where(F.col("complaintresolution_date").isNull()).alias("no_resolution"),
        *_exact_mean_parts(_resolution_time(), "res"),
    )
    return agg.select("opa_account_num", "number_complaints_resolved", "no_resolution",
                      _mean_days("res").alias("mean_days_to_resolution"))


SUMMARY_COLUMNS = ("number_complaints", "perc_311", "no_investigation", "number_complaints_investigated",
                   "mean_time_to_investigation", "number_complaints_resolved", "no_resolution",
                   "time_to_resolution")


def complaint_summary(cohort_rows: DataFrame, request_rows: DataFrame) -> DataFrame:
    """The eight complaint measures of the report, one row per account with cohort complaints."""
    m = complaint_measures(cohort_rows, request_rows)
    return m.select(
        "opa_account_num", "number_complaints",
        percent("_called", "number_complaints").alias("perc_311"),
        "no_investigation", "number_complaints_investigated",
        _mean_whole_days("inv").alias("mean_time_to_investigation"),
        "number_complaints_resolved", "no_resolution",
        _mean_whole_days("res").alias("time_to_resolution"),
    )


def slowest_ranking(timeliness: DataFrame, mean_col: str) -> DataFrame:
    """Accounts with a mean, ranked 1..n from the largest mean; ties by account."""
    rows = timeliness.where(F.col(mean_col).isNotNull()).select("opa_account_num", mean_col)
    ranked = global_rank(rows, [F.col(mean_col).desc(), F.col("opa_account_num").asc()], "rank")
    return ranked.select("rank", "opa_account_num", mean_col)


def monthly_complaint_trend(cohort_rows: DataFrame) -> DataFrame:
    return cohort_rows.groupBy(month_start("complaintdate").alias("month"), "complaintcodename").agg(
        F.count(F.lit(1)).alias("complaints"), F.countDistinct("opa_account_num").alias("accounts"))


def complaint_code_mix(complaint_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Citywide complaints per code, and the share of them at cohort properties."""
    members = cohort.select("opa_account_num", F.lit(True).alias("_member"))
    rows = complaint_rows.join(members, "opa_account_num", "left")
    agg = rows.groupBy("complaintcodename").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.countDistinct("opa_account_num").alias("accounts"),
        count_where(F.col("_member")).alias("cohort_complaints"),
    )
    return agg.withColumn("cohort_share", percent("cohort_complaints", "complaints"))


def uninvestigated_complaints(cohort_rows: DataFrame, cfg: ReportConfig = DEFAULT, min_age_days: int = 30) -> DataFrame:
    """Work list: cohort complaints with no investigation, filed at least ``min_age_days`` ago."""
    age = days_until("complaintdate", cfg.as_of_midnight)
    cutoff = ts_literal(cfg.as_of_midnight - dt.timedelta(days=min_age_days))
    return (cohort_rows.where(F.col("initialinvestigation_date").isNull() & (F.col("complaintdate") <= cutoff))
            .select("cartodb_id", "opa_account_num", "complaintcodename", "complaintdate", age.alias("age_days")))


def investigation_delay_histogram(cohort_rows: DataFrame, cap_days: int = 60) -> DataFrame:
    """Complaints per whole day of delay to first investigation; the last bucket is ``cap_days`` or more."""
    micros = _investigation_delay()
    days = F.least(F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint"), F.lit(cap_days).cast("bigint"))
    return (cohort_rows.where(micros.isNotNull()).groupBy(days.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("complaints")))


def complaint_resolution_by_code(cohort_rows: DataFrame) -> DataFrame:
    """Per code: complaints, resolved ones, and mean and median days to resolution."""
    days = _resolution_time() / F.lit(float(MICROS_PER_DAY))
    rows = cohort_rows.withColumn("_days", days)
    agg = rows.groupBy("complaintcodename").agg(
        F.count(F.lit(1)).alias("complaints"),
        count_where(F.col("complaintresolution_date").isNotNull()).alias("resolved"),
        F.avg("_days").alias("mean_days_to_resolution"),
    )
    medians = exact_median(rows, ["complaintcodename"], "_days", "median_days_to_resolution")
    return agg.join(medians, "complaintcodename", "left")


class ComplaintInputs:
    """The shared inputs of the complaint jobs, built once per job from the city tables.

    The license and complaint extracts and the cohort feed several branches
    of every job; with ``materialize`` each is computed once and read back
    from the checkpoint folder by all branches.
    """

    def __init__(self, tables: CityTables, cfg: ReportConfig = DEFAULT, materialize: bool = True):
        keep = _materialize if materialize else (lambda df: df)
        self.cfg = cfg
        self.licenses = keep(lic.license_extract(tables.business_licenses, cfg))
        self.complaints = keep(complaint_extract(tables.complaints, cfg))
        self.requests = service_request_extract(tables.public_cases_fc, cfg)
        self.cohort = keep(cohort_accounts(self.licenses, self.complaints, cfg))
        self.cohort_complaints = cohort_complaints(self.complaints, self.cohort)


def _inputs(spark: SparkSession, tables_dir: str, cfg: ReportConfig) -> ComplaintInputs:
    return ComplaintInputs(CityTables(spark, tables_dir), cfg)


# Runnable jobs over a folder of city tables.

def service_request_extract_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return service_request_extract(CityTables(spark, tables_dir).public_cases_fc, cfg)


def complaint_extract_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return complaint_extract(CityTables(spark, tables_dir).complaints, cfg)


def cohort_accounts_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return _inputs(spark, tables_dir, cfg).cohort


def unlicensed_properties_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = _inputs(spark, tables_dir, cfg)
    return unlicensed_properties(i.complaints, i.cohort)


def cohort_complaints_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return _inputs(spark, tables_dir, cfg).cohort_complaints


def complaint_311_link_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = _inputs(spark, tables_dir, cfg)
    return complaint_311_link(i.cohort_complaints, i.requests)


def complaint_311_share_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = _inputs(spark, tables_dir, cfg)
    return complaint_311_share(i.cohort_complaints, i.requests)


def investigation_timeliness_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return investigation_timeliness(_inputs(spark, tables_dir, cfg).cohort_complaints)


def resolution_timeliness_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return resolution_timeliness(_inputs(spark, tables_dir, cfg).cohort_complaints)


def complaint_summary_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = _inputs(spark, tables_dir, cfg)
    return complaint_summary(i.cohort_complaints, i.requests)


def slowest_investigation_ranking_query(spark: SparkSession, tables_dir: str,
                                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    return slowest_ranking(investigation_timeliness_query(spark, tables_dir, cfg), "mean_days_to_investigation")


def slowest_resolution_ranking_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return slowest_ranking(resolution_timeliness_query(spark, tables_dir, cfg), "mean_days_to_resolution")


def monthly_complaint_trend_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return monthly_complaint_trend(_inputs(spark, tables_dir, cfg).cohort_complaints)


def complaint_code_mix_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = _inputs(spark, tables_dir, cfg)
    return complaint_code_mix(i.complaints, i.cohort)


def uninvestigated_complaints_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                    min_age_days: int = 30) -> DataFrame:
    return uninvestigated_complaints(_inputs(spark, tables_dir, cfg).cohort_complaints, cfg, min_age_days)


def investigation_delay_histogram_query(spark: SparkSession, tables_dir: str,
                                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    return investigation_delay_histogram(_inputs(spark, tables_dir, cfg).cohort_complaints)


def complaint_resolution_by_code_query(spark: SparkSession, tables_dir: str,
                                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    return complaint_resolution_by_code(_inputs(spark, tables_dir, cfg).cohort_complaints)


def top_complaint_codes(complaint_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent codes with their counts, ranked 1..k (ties by code).

    Counts are exact: the per-code aggregation is partial on every executor
    and the number of codes is small, so only ``k`` rows reach the final sort.
    """
    counts = complaint_rows.groupBy("complaintcodename").agg(F.count(F.lit(1)).alias("complaints"))
    top = counts.orderBy(F.col("complaints").desc(), F.col("complaintcodename").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("complaints").desc(), F.col("complaintcodename").asc())).cast("bigint"))
    return ranked.select("rank", "complaintcodename", "complaints")


def approx_top_complaint_codes_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return top_complaint_codes(complaint_extract(CityTables(spark, tables_dir).complaints, cfg))
