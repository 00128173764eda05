"""Investigation and violation pipelines for the cohort of properties.

Fact tables are aggregated per account first (a partial aggregation that
shrinks a hot account on the map side) and only then joined to the cohort,
which holds one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig, column_label
from parcelwatch.functions.columns import count_where, days_until, percent, ts_literal
from parcelwatch.operators.aggregates import discover_labels, latest_per_key
from parcelwatch.plans.complaints import ComplaintInputs
from parcelwatch.sources.tables import CityTables

CURRENT_VIOLATION_COLUMNS = ("violationnumber", "cartodb_id", "opa_account_num", "casenumber",
                             "caseprioritydesc", "violationstatus", "casecreateddate",
                             "violationresolutiondate")


def recent_investigations(investigations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return investigations.where(F.col("investigationcompleted") >= ts_literal(cfg.lookback_start))


def violations_since(violations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return violations.where(F.col("casecreateddate") >= ts_literal(cfg.since_midnight))


def investigation_counts(investigations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Investigations completed in the look-back per account."""
    return recent_investigations(investigations, cfg).groupBy("opa_account_num").agg(
        F.count(F.lit(1)).alias("overall_num_investigations"))


def investigation_summary(investigations: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT,
                          counts: DataFrame | None = None) -> DataFrame:
    """Investigations completed in the look-back per cohort account; from their ``counts`` where these are there already."""
    counts = investigation_counts(investigations, cfg) if counts is None else counts
    return counts.join(cohort.select("opa_account_num"), "opa_account_num")


def priority_names(cfg: ReportConfig) -> dict[str, str]:
    """{column name: priority label}, e.g. IMMINENTLY_DANGEROUS for 'IMMINENTLY DANGEROUS'."""
    return {column_label(p): p for p in cfg.priorities}


def discovered_priorities(violations: DataFrame, cfg: ReportConfig = DEFAULT, max_labels: int = 50) -> ReportConfig:
    """``cfg`` with the priority labels found among violations since the fixed date, sorted.

    For tables whose labels are not known in advance; the bounded distinct
    list is the only thing collected.
    """
    return cfg.with_priorities(discover_labels(violations_since(violations, cfg), "caseprioritydesc", max_labels))


def violation_counts(violations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Violations since the fixed date per account: by listed priority, in total and with any priority."""
    return violations_since(violations, cfg).groupBy("opa_account_num").agg(
        *[count_where(F.col("caseprioritydesc") == F.lit(p)).alias(n) for n, p in priority_names(cfg).items()],
        F.count(F.lit(1)).alias("total_violations"),
        F.count("caseprioritydesc").alias("_with_priority"),
    )


def violation_summary(violations: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT,
                      counts: DataFrame | None = None) -> DataFrame:
    """Violations since the fixed date per cohort account, by listed priority and in total.

    The total counts rows without a priority too; an account whose rows all
    lack a priority is left out. Where the ``counts`` per account are there already, they are used.
    """
    counts = violation_counts(violations, cfg) if counts is None else counts
    return (counts.where(F.col("_with_priority") > 0)
            .join(cohort.select("opa_account_num"), "opa_account_num")
            .select("opa_account_num", *priority_names(cfg), "total_violations"))


def violations_current(violations: DataFrame) -> DataFrame:
    """The latest delivered record (largest cartodb_id) per violation number."""
    return latest_per_key(violations.select(*CURRENT_VIOLATION_COLUMNS), ["violationnumber"], ["cartodb_id"])


def violation_priority_by_year(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("casecreateddate").isNotNull())
    return rows.groupBy(F.year("casecreateddate").alias("year"), "caseprioritydesc").agg(
        F.countDistinct("violationnumber").alias("violations"),
        F.countDistinct("opa_account_num").alias("accounts"),
        count_where(F.col("violationstatus") == "OPEN").alias("open_violations"),
    )


def open_violation_backlog(current: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Open violations per cohort account and the age of the oldest one at the run date."""
    rows = violations_since(current, cfg).where(F.col("violationstatus") == "OPEN")
    agg = rows.groupBy("opa_account_num").agg(
        F.count(F.lit(1)).alias("open_violations"), F.min("casecreateddate").alias("oldest_open"))
    return (agg.join(cohort.select("opa_account_num"), "opa_account_num")
            .withColumn("oldest_age_days", days_until("oldest_open", cfg.as_of_midnight)))


def repeat_violation_accounts(current: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT,
                              min_years: int = 3) -> DataFrame:
    """Cohort accounts cited in at least ``min_years`` distinct calendar years."""
    year = F.year("casecreateddate")
    agg = violations_since(current, cfg).groupBy("opa_account_num").agg(
        F.countDistinct(year).alias("years"),
        F.countDistinct("violationnumber").alias("violations"),
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
    )
    return (agg.where(F.col("years") >= min_years)
            .join(cohort.select("opa_account_num"), "opa_account_num")
            .select("opa_account_num", "years", "violations", "first_year", "last_year"))


def violation_cohort_share(current: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per priority, all violations since the fixed date and the share at cohort properties."""
    members = cohort.select("opa_account_num", F.lit(True).alias("_member"))
    rows = violations_since(current, cfg).join(members, "opa_account_num", "left")
    agg = rows.groupBy("caseprioritydesc").agg(
        F.count(F.lit(1)).alias("violations"), count_where(F.col("_member")).alias("cohort_violations"))
    return agg.withColumn("cohort_share", percent("cohort_violations", "violations"))


def account_enforcement_history(cohort_rows: DataFrame, investigations: DataFrame, violations: DataFrame,
                                cohort: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per cohort account and calendar year: complaints, investigations and violations.

    The three yearly counts are stacked and summed, which needs one shuffle
    instead of two full outer joins.
    """
    accounts = cohort.select("opa_account_num")
    zero = F.lit(0).cast("bigint")
    complaints = cohort_rows.groupBy("opa_account_num", F.year("complaintdate").alias("year")).agg(
        F.count(F.lit(1)).alias("complaints")).select("opa_account_num", "year", "complaints",
                                                    zero.alias("investigations"), zero.alias("violations"))
    inv = (recent_investigations(investigations, cfg)
           .groupBy("opa_account_num", F.year("investigationcompleted").alias("year"))
           .agg(F.count(F.lit(1)).alias("investigations")).join(accounts, "opa_account_num")
           .select("opa_account_num", "year", zero.alias("complaints"), "investigations", zero.alias("violations")))
    reported = violation_summary(violations, cohort, cfg).select("opa_account_num")
    vio = (violations_since(violations, cfg)
           .groupBy("opa_account_num", F.year("casecreateddate").alias("year"))
           .agg(F.count(F.lit(1)).alias("violations")).join(reported, "opa_account_num")
           .select("opa_account_num", "year", zero.alias("complaints"), zero.alias("investigations"), "violations"))
    stacked = complaints.unionByName(inv).unionByName(vio)
    return stacked.groupBy("opa_account_num", "year").agg(
        F.sum("complaints").cast("bigint").alias("complaints"),
        F.sum("investigations").cast("bigint").alias("investigations"),
        F.sum("violations").cast("bigint").alias("violations"),
    )


# Runnable jobs over a folder of city tables.

def investigation_summary_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return investigation_summary(t.case_investigations, ComplaintInputs(t, cfg).cohort, cfg)


def violation_summary_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return violation_summary(t.violations, ComplaintInputs(t, cfg).cohort, cfg)


def violation_priority_by_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_priority_by_year(violations_current(CityTables(spark, tables_dir).violations))


def open_violation_backlog_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return open_violation_backlog(violations_current(t.violations), ComplaintInputs(t, cfg).cohort, cfg)


def repeat_violation_accounts_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                    min_years: int = 3) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return repeat_violation_accounts(violations_current(t.violations), ComplaintInputs(t, cfg).cohort, cfg, min_years)


def violation_cohort_share_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return violation_cohort_share(violations_current(t.violations), ComplaintInputs(t, cfg).cohort, cfg)


def account_enforcement_history_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    i = ComplaintInputs(t, cfg)
    return account_enforcement_history(i.cohort_complaints, t.case_investigations, t.violations, i.cohort, cfg)
