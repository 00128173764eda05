"""The property report from the city's remote service instead of a folder of tables.

The five tables are first landed as Parquet, so that the report's several passes
over them cost the service a single read. The service applies the report's conditions
on dates, license types, service names and complaint codes, so only rows that count are fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import ts_literal
from parcelwatch.plans.enforcement import discovered_priorities
from parcelwatch.plans.report import materialized_report
from parcelwatch.sinks.pointer import next_place, switch_to
from parcelwatch.sources.remote import read_remote_table
from parcelwatch.sources.tables import CityTables, table_path


def land_city_tables(spark: SparkSession, url: str, folder: str, cfg: ReportConfig = DEFAULT, **options) -> None:
    """Writes the rows that the report reads to ``folder``, in place of what is there.

    ``options`` are those of ``read_remote_table``.
    """
    start = ts_literal(cfg.lookback_start)
    code = F.col("complaintcodename")
    wanted = {
        "business_licenses": F.col("licensetype").isin(*cfg.license_types) & (F.col("mostrecentissuedate") >= start),
        "public_cases_fc": F.col("service_name").isin(*cfg.service_names) & (F.col("requested_datetime") >= start),
        "complaints": code.isNotNull() & ~code.isin(*cfg.excluded_codes)
        & (F.col("complaintdate") >= F.lit(cfg.lookback_start.strftime("%Y-%m-%d"))),
        "case_investigations": F.col("investigationcompleted") >= start,
        "violations": F.col("casecreateddate") >= ts_literal(cfg.since_midnight),
    }
    for table, condition in wanted.items():
        read_remote_table(spark, url, table, **options).where(condition).write.mode("overwrite").parquet(table_path(folder, table))


def remote_property_report(spark: SparkSession, url: str, folder: str, cfg: ReportConfig = DEFAULT,
                           find_priorities: bool = False, **options) -> DataFrame:
    """Lands the remote tables in ``folder`` and builds the report from them.

    With ``find_priorities`` the report has a column for each violation
    priority found in the landed rows, not for those that ``cfg`` lists.
    """
    land_city_tables(spark, url, folder, cfg, **options)
    if find_priorities:
        cfg = discovered_priorities(CityTables(spark, folder).violations, cfg)
    return materialized_report(spark, folder, cfg)


def remote_report_run(spark: SparkSession, url: str, folder: str, cfg: ReportConfig = DEFAULT, **options) -> DataFrame:
    """One run from the service to the stored report: the landed tables and the report become current together.

    They replace those of the last run but one, so a run that fails leaves the tables and the report before it in place
    (``sinks.pointer.current`` names their folder).
    """
    place = next_place(spark, folder)
    remote_property_report(spark, url, f"{place}/tables", cfg, **options).write.mode("overwrite").parquet(f"{place}/report")
    switch_to(spark, folder, place)
    return spark.read.parquet(f"{place}/report")
