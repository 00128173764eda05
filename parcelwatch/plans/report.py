"""The property report: one wide row set of licensed and flagged properties.

Rows come from the license profiles and the flagged properties; each row is
extended by its account's complaint, investigation and violation measures.
An account can have several rows (one per owner / location combination), and
every row repeats the account's measures. ``report_by_account`` reduces the
report to one row per account for anything that sums account measures.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig, column_label
from parcelwatch.operators.aggregates import fill_zero
from parcelwatch.plans import licenses as lic
from parcelwatch.plans.complaints import SUMMARY_COLUMNS, ComplaintInputs, complaint_summary, unlicensed_properties
from parcelwatch.plans.enforcement import (
    investigation_summary, priority_names, violation_summary, violations_since,
)
from parcelwatch.plans.outputs import run_key
from parcelwatch.session import materialize, output_path
from parcelwatch.sinks.pointer import next_place, switch_to
from parcelwatch.sources.tables import CityTables

MEAN_COLUMNS = ("mean_time_to_investigation", "time_to_resolution")


def universe_columns(cfg: ReportConfig = DEFAULT) -> list[str]:
    return ["opa_account_num", "opa_owner", "business_name", "address", "geometry",
            *cfg.license_statuses, "Active_TF", *lic.report_type_status_names(cfg)]


def report_columns(cfg: ReportConfig = DEFAULT) -> list[str]:
    return [*universe_columns(cfg), *SUMMARY_COLUMNS, "overall_num_investigations",
            *priority_names(cfg), "total_violations"]


def property_universe(profile: DataFrame, unlicensed: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """License profiles stacked on flagged properties, located, zero-filled, in report order."""
    ts_names = lic.report_type_status_names(cfg)
    zero = F.lit(0).cast("bigint")
    flagged = unlicensed.select(
        "opa_account_num", "opa_owner", F.lit(None).cast("string").alias("business_name"), "address",
        "geometry", *[zero.alias(s) for s in cfg.license_statuses],
        F.lit(None).cast("string").alias("Active_TF"), *[zero.alias(c) for c in ts_names])
    stacked = profile.select(*universe_columns(cfg)).unionByName(flagged)
    return fill_zero(stacked.where(F.col("geometry").isNotNull())).select(*universe_columns(cfg))


def property_report(universe: DataFrame, complaints: DataFrame, investigations: DataFrame,
                    violations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The universe left-joined to the three per-account summaries; absent counts are 0.

    Each summary holds one row per account, so the joins never multiply rows.
    The two mean durations stay null where an account has none.
    """
    joined = (universe.join(complaints, "opa_account_num", "left")
              .join(investigations, "opa_account_num", "left")
              .join(violations, "opa_account_num", "left"))
    return fill_zero(joined.select(*report_columns(cfg)), exclude=MEAN_COLUMNS)


def report_by_account(report: DataFrame, cohort: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per account: its row, owner and location counts, kind, and account measures."""
    measures = [*cfg.license_statuses, *SUMMARY_COLUMNS, "overall_num_investigations", "total_violations"]
    agg = report.groupBy("opa_account_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("opa_owner").alias("owners"),
        F.count_distinct(F.col("geometry")).alias("locations"),
        *[F.first(c).alias(c) for c in measures],
    )
    return agg.join(cohort, "opa_account_num", "left").select(
        "opa_account_num", "rows", "owners", "locations", "kind", *measures)


class ReportInputs(ComplaintInputs):
    """Everything the report is built from, sharing one scan per city table.

    ``investigations`` and ``violations`` are their counts per account, for callers that have them already.
    """

    def __init__(self, tables: CityTables, cfg: ReportConfig = DEFAULT, investigations: DataFrame | None = None,
                 violations: DataFrame | None = None):
        super().__init__(tables, cfg)
        self.tables = tables
        self.profile = lic.license_profile(self.licenses, cfg)
        self.unlicensed = unlicensed_properties(self.complaints, self.cohort)
        self.universe = property_universe(self.profile, self.unlicensed, cfg)
        self.complaint_summary = complaint_summary(self.cohort_complaints, self.requests)
        self.investigation_summary = investigation_summary(tables.case_investigations, self.cohort, cfg, investigations)
        self.violation_summary = violation_summary(tables.violations, self.cohort, cfg, violations)

    def report(self) -> DataFrame:
        return property_report(self.universe, self.complaint_summary, self.investigation_summary,
                               self.violation_summary, self.cfg)


def build_report(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The lazy report plan over a folder of city tables."""
    return ReportInputs(CityTables(spark, tables_dir), cfg).report()


def materialized_report(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report written as a table of its own; later stages read the table, not the plan behind it."""
    return materialize(build_report(spark, tables_dir, cfg))


def found_priority_counts(violations: DataFrame, report: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report account and priority label that its violations have: their number, beside the account's total."""
    counts = violations_since(violations, cfg).groupBy("opa_account_num", "caseprioritydesc").agg(F.count(F.lit(1)).alias("violations"))
    totals = counts.groupBy("opa_account_num").agg(F.sum("violations").alias("total_violations"))
    members = report.select("opa_account_num").distinct()
    return counts.where(F.col("caseprioritydesc").isNotNull()).join(totals, "opa_account_num").join(members, "opa_account_num", "left_semi").select(
        "opa_account_num", "caseprioritydesc", "violations", "total_violations")


def found_priority_columns(labels: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """{label: column name}; labels that differ in case or blanks only get a number to tell their columns apart."""
    used, names = {c.lower() for c in taken}, {}
    for label in sorted(labels):
        name = stem = column_label(label)
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{stem}_{number}"
        used.add(name.lower())
        names[label] = name
    return names


def report_with_found_priorities(report: DataFrame, counts: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report with one violation column for each label in ``counts`` in place of the listed ones.

    The labels, one for each column, are all that the driver sees.
    """
    kept = [c for c in report.columns if c not in (*priority_names(cfg), "total_violations")]
    names = found_priority_columns([r[0] for r in counts.select("caseprioritydesc").distinct().collect()], [*kept, "total_violations"])
    by_label = counts.groupBy("opa_account_num").agg(F.map_from_entries(F.collect_list(F.struct("caseprioritydesc", "violations"))).alias("_found"))
    zero = F.lit(0).cast("bigint")
    return report.join(by_label, "opa_account_num", "left").select(
        *kept, *[F.coalesce(F.try_element_at("_found", F.lit(label)), zero).alias(name) for label, name in names.items()], "total_violations")


# Runnable jobs over a folder of city tables.

def property_report_found_priorities_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Stores the report with a column for each priority found, and returns these columns' counts in long form."""
    report = materialized_report(spark, tables_dir, cfg)
    counts = materialize(found_priority_counts(CityTables(spark, tables_dir).violations, report, cfg))
    folder = output_path(spark, "property_report_found_priorities", run_key(tables_dir, cfg))
    place = next_place(spark, folder)
    report_with_found_priorities(report, counts, cfg).write.mode("overwrite").parquet(place)
    switch_to(spark, folder, place)
    return counts


def property_universe_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return ReportInputs(CityTables(spark, tables_dir), cfg).universe


def property_report_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return materialized_report(spark, tables_dir, cfg)


def property_report_by_account_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    i = ReportInputs(CityTables(spark, tables_dir), cfg)
    return report_by_account(i.report(), i.cohort, cfg)
