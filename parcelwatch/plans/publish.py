"""Publishing the report: CSV in degrees, GeoJSON in Web Mercator metres, dated snapshots.

Published files use the report's original column labels (for example
'Hazardous Materials_Active' and 'IMMINENTLY DANGEROUS'); the tables keep the
underscore names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parcelwatch.config import DEFAULT, ReportConfig, column_label
from parcelwatch.functions.geo import to_web_mercator, with_crs
from parcelwatch.plans.outputs import run_key
from parcelwatch.plans.report import materialized_report
from parcelwatch.session import output_path
from parcelwatch.sinks.files import read_csv_text, write_csv, write_geojson
from parcelwatch.sinks.pointer import next_place, switch_to
from parcelwatch.sources.geojson import read_geojson

WEB_MERCATOR = 3857

CHANGE_MEASURES = ("Active", "Closed", "Expired", "Inactive", "Revoked", "number_complaints", "perc_311",
                   "no_investigation", "number_complaints_investigated", "mean_time_to_investigation",
                   "number_complaints_resolved", "no_resolution", "time_to_resolution",
                   "overall_num_investigations", "total_violations")


def report_labels(cfg: ReportConfig = DEFAULT) -> dict[str, str]:
    """{column name: published label} for the columns whose label has blanks or slashes."""
    labels = {column_label(f"{t}_{s}"): f"{t}_{s}" for t, s in cfg.type_status_order}
    labels.update({column_label(p): p for p in cfg.priorities})
    return labels


def publish_csv(report: DataFrame, path: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Writes the report as CSV (geometry as WKT in degrees) and returns the files parsed as text."""
    write_csv(report, path, report_labels(cfg))
    return read_csv_text(report.sparkSession, path, list(report.columns))


def publish_geojson(report: DataFrame, path: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Writes the report as EPSG:3857 GeoJSON and returns the features read back as report columns."""
    labels = report_labels(cfg)
    projected = with_crs(report.withColumn("geometry", to_web_mercator("geometry")), "geometry", WEB_MERCATOR)
    write_geojson(projected, path, WEB_MERCATOR, labels=labels)
    props = T.StructType([T.StructField(labels.get(f.name, f.name), f.dataType)
                          for f in projected.schema.fields if f.name != "geometry"])
    back = read_geojson(report.sparkSession, path, props)
    inverse = {v: k for k, v in labels.items()}
    out = back.select(*[F.col(f"`{c}`").alias(inverse.get(c, c)) for c in back.columns]).select(*report.columns)
    return with_crs(out, "geometry", WEB_MERCATOR)


def store_snapshot(report: DataFrame, path: str, as_of: dt.date) -> DataFrame:
    """Stores the report as the ``snapshot_date = as_of`` partition; other dates stay untouched."""
    (report.withColumn("snapshot_date", F.lit(as_of)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))
    stored = report.sparkSession.read.parquet(path).where(F.col("snapshot_date") == F.lit(as_of))
    return stored.select(*report.columns, "snapshot_date")


def snapshot_changes(previous: DataFrame, current: DataFrame, measures=CHANGE_MEASURES) -> DataFrame:
    """Per account and measure: added, removed, or changed (nulls equal) between two reports.

    Each report is first reduced to one row per account, then the two are
    full-outer-joined once on the account and unpivoted.
    """
    def per_account(report: DataFrame, tag: str) -> DataFrame:
        firsts = [F.first(F.col(m)).cast("double").alias(f"{tag}_{m}") for m in measures]
        return report.groupBy("opa_account_num").agg(F.lit(True).alias(f"_{tag}"), *firsts)

    joined = per_account(previous, "p").join(per_account(current, "c"), "opa_account_num", "full_outer")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("previous_value"),
                               F.col(f"c_{m}").alias("current_value")) for m in measures])
    long = joined.select("opa_account_num", "_p", "_c", F.inline(cells))
    change = (F.when(F.col("_p").isNull(), F.lit("added"))
              .when(F.col("_c").isNull(), F.lit("removed"))
              .when(~F.col("previous_value").eqNullSafe(F.col("current_value")), F.lit("changed")))
    return (long.withColumn("change", change).where(F.col("change").isNotNull())
            .select("opa_account_num", "measure", "previous_value", "current_value", "change"))


def snapshot_history(snapshots: DataFrame, measures=CHANGE_MEASURES) -> DataFrame:
    """Per account, stored date and measure: the value and its change since the account's previous date.

    ``snapshots`` is the stored snapshot table (report rows plus
    ``snapshot_date``). Rows repeat an account's measures, so each (account,
    date) is first reduced to one row, map-side, whatever the number of rows
    an account has. A window per account then orders its few dates; the
    previous value is that of the account's previous stored date, and the
    change is null on its first date or where either value is null.
    """
    per_date = snapshots.groupBy("opa_account_num", "snapshot_date").agg(
        *[F.first(F.col(m)).cast("double").alias(m) for m in measures])
    w = Window.partitionBy("opa_account_num").orderBy("snapshot_date")
    with_previous = per_date.withColumns({f"_p_{m}": F.lag(m).over(w) for m in measures})
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                               F.col(f"_p_{m}").alias("previous_value")) for m in measures])
    long = with_previous.select("opa_account_num", "snapshot_date", F.inline(cells))
    return long.select("opa_account_num", "snapshot_date", "measure", "value", "previous_value",
                       (F.col("value") - F.col("previous_value")).alias("change"))


def _replace(publish: Callable[..., DataFrame], report: DataFrame, folder: str, cfg: ReportConfig) -> DataFrame:
    """Publishes the report as the current files of ``folder`` and returns them read back."""
    place = next_place(report.sparkSession, folder)
    files = publish(report, place, cfg)
    switch_to(report.sparkSession, folder, place)
    return files


# Runnable jobs over a folder of city tables.

def property_report_csv_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_path(spark, "property_report_csv", run_key(tables_dir, cfg))
    return _replace(publish_csv, materialized_report(spark, tables_dir, cfg), folder, cfg)


def property_report_geojson_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_path(spark, "property_report_geojson", run_key(tables_dir, cfg))
    return _replace(publish_geojson, materialized_report(spark, tables_dir, cfg), folder, cfg)


def snapshot_table_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, "property_report_snapshots", run_key(tables_dir))


def report_snapshot_refresh_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    report = materialized_report(spark, tables_dir, cfg)
    return store_snapshot(report, snapshot_table_path(spark, tables_dir), cfg.as_of)


def report_snapshot_changes_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                  previous: dt.date = dt.date(2024, 1, 1),
                                  current: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    before = materialized_report(spark, tables_dir, cfg.with_as_of(previous))
    after = materialized_report(spark, tables_dir, cfg.with_as_of(current))
    return snapshot_changes(before, after)


HISTORY_DATES = (dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1))


def report_snapshot_history_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                  dates=HISTORY_DATES) -> DataFrame:
    """Stores the report as of each date in its own snapshot table, then reads the history of those dates."""
    path = output_path(spark, "report_snapshot_history", run_key(tables_dir))
    for day in dates:
        store_snapshot(materialized_report(spark, tables_dir, cfg.with_as_of(day)), path, day)
    stored = spark.read.parquet(path).where(F.col("snapshot_date").isin(*dates))
    return snapshot_history(stored)


def weekly_refresh(spark: SparkSession, tables_dir: str, out_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The scheduled run: the report computed once, then CSV, GeoJSON and the dated snapshot.

    The files go where those of the last run but one are. Once all are complete,
    the pointer in ``out_dir`` names their folder (``sinks.pointer.current`` reads it),
    so a run that fails leaves the published files as they were. A rerun for the same date
    replaces that date's snapshot partition.
    """
    run = next_place(spark, out_dir)
    report = materialized_report(spark, tables_dir, cfg)
    publish_csv(report, f"{run}/csv", cfg)
    publish_geojson(report, f"{run}/geojson", cfg)
    store_snapshot(report, f"{out_dir}/snapshots", cfg.as_of)
    switch_to(spark, out_dir, run)
    return report


def weekly_refresh_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return weekly_refresh(spark, tables_dir, output_path(spark, "weekly_refresh", run_key(tables_dir)), cfg)
