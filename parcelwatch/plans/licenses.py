"""License pipelines: which properties hold a relevant license, and in what state.

Each function takes DataFrames and a ``ReportConfig`` and returns a lazy
DataFrame; nothing is collected. Functions named ``*_query`` take a session
and the folder holding the city tables and are the runnable jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig, column_label
from parcelwatch.functions.columns import (
    count_where, days_until, month_start, not_equal_keep_null, ts_literal,
)
from parcelwatch.operators.aggregates import drop_null_keys, ordered_concat, pivot_pair_counts, pivot_value_counts
from parcelwatch.sources.tables import CityTables

EXTRACT_COLUMNS = ("cartodb_id", "opa_account_num", "opa_owner", "business_name", "address",
                   "licensetype", "licensestatus", "parcel_id_num", "mostrecentissuedate", "geometry")


def type_status_columns(cfg: ReportConfig) -> dict[str, tuple[str, str]]:
    """{column name: (type, status)} for every relevant type and reported status, type-major."""
    return {column_label(f"{t}_{s}"): (t, s) for t in cfg.license_types for s in cfg.license_statuses}


def report_type_status_names(cfg: ReportConfig) -> list[str]:
    """The fifteen type-by-status columns in report order."""
    return [column_label(f"{t}_{s}") for t, s in cfg.type_status_order]


def license_extract(licenses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Recent licenses of the relevant types, without retired parcels.

    The type and date predicates reach the Parquet scan; the retired-parcel
    test keeps null parcels, which a plain ``!=`` would drop.
    """
    return licenses.where(
        F.col("licensetype").isin(*cfg.license_types)
        & (F.col("mostrecentissuedate") >= ts_literal(cfg.lookback_start))
        & not_equal_keep_null("parcel_id_num", cfg.retired_parcel)
    ).select(*EXTRACT_COLUMNS)


def license_matrix(extract: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Type-by-status license counts per (account, owner); one aggregation."""
    rows = drop_null_keys(extract, ["opa_account_num", "opa_owner", "licensestatus"])
    return pivot_pair_counts(rows, ["opa_account_num", "opa_owner"], "licensetype", "licensestatus",
                             type_status_columns(cfg))


def license_status(extract: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Status counts per account plus ``Active_TF``; unlisted statuses count nowhere."""
    rows = drop_null_keys(extract, ["opa_account_num", "licensestatus"])
    counts = pivot_value_counts(rows, ["opa_account_num"], "licensestatus",
                                {s: s for s in cfg.license_statuses})
    return counts.withColumn(
        "Active_TF", F.when(F.col("Active") > 0, F.lit("Active")).otherwise(F.lit("Not Active")))


def business_names(extract: DataFrame) -> DataFrame:
    """Per account, every license's business name ('NA' when missing) in cartodb_id order."""
    rows = drop_null_keys(extract, ["opa_account_num"])
    return rows.groupBy("opa_account_num").agg(
        ordered_concat(F.coalesce(F.col("business_name"), F.lit("NA")), "cartodb_id").alias("business_name"))


def license_profile(extract: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Status counts, type-by-status count vectors, names and locations per licensed account.

    An account with k distinct count vectors and m distinct (owner, address,
    location) tuples gets k x m rows. Both sides are made distinct before the
    join on the account, so no per-license product is ever built.
    """
    ts_names = list(type_status_columns(cfg))
    status = license_status(extract, cfg)
    vectors = license_matrix(extract, cfg).select("opa_account_num", *ts_names).distinct()
    names = business_names(extract)
    places = extract.where(F.col("opa_account_num").isNotNull()).select(
        "opa_account_num", "opa_owner", "address", "geometry").distinct()
    zero = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ts_names]
    joined = (status.join(vectors, "opa_account_num", "left")
              .join(names, "opa_account_num", "left")
              .join(places, "opa_account_num", "left"))
    return joined.select(
        "opa_account_num", *cfg.license_statuses, "Active_TF", *zero,
        "business_name", "opa_owner", "address", "geometry",
    ).distinct()


def license_status_by_type(extract: DataFrame) -> DataFrame:
    """Citywide licenses and distinct accounts per (type, status); null status is a group."""
    return extract.groupBy("licensetype", "licensestatus").agg(
        F.count(F.lit(1)).alias("licenses"), F.countDistinct("opa_account_num").alias("accounts"))


def active_license_past_expiry(licenses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Relevant licenses still 'Active' although their expiration date has passed."""
    extract = license_extract(licenses, cfg).where(F.col("licensestatus") == "Active").select("cartodb_id")
    expiry = licenses.select("cartodb_id", "opa_account_num", "licensetype", "expirationdate")
    due = ts_literal(cfg.as_of_midnight)
    return (extract.join(expiry, "cartodb_id")
            .where(F.col("expirationdate") < due)
            .select("cartodb_id", "opa_account_num", "licensetype", "expirationdate",
                    days_until("expirationdate", cfg.as_of_midnight).alias("days_overdue")))


def owner_portfolio(extract: DataFrame) -> DataFrame:
    """Per normalized owner name: accounts, licenses, active licenses and license types."""
    owner = F.upper(F.trim(F.col("opa_owner")))
    rows = extract.withColumn("owner", owner).where(F.col("owner").isNotNull() & (F.col("owner") != ""))
    return rows.groupBy("owner").agg(
        F.countDistinct("opa_account_num").alias("accounts"),
        F.count(F.lit(1)).alias("licenses"),
        count_where(F.col("licensestatus") == "Active").alias("active_licenses"),
        F.countDistinct("licensetype").alias("types"),
    )


def license_issuance_trend(licenses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """New relevant licenses per month of first issue, over the whole history."""
    rows = licenses.where(F.col("licensetype").isin(*cfg.license_types) & F.col("initialissuedate").isNotNull())
    return rows.groupBy(month_start("initialissuedate").alias("month"), "licensetype").agg(
        F.count(F.lit(1)).alias("licenses"), F.countDistinct("opa_account_num").alias("accounts"))


# Runnable jobs over a folder of city tables.

def license_extract_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return license_extract(CityTables(spark, tables_dir).business_licenses, cfg)


def license_matrix_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    ts_names = list(type_status_columns(cfg))
    return license_matrix(license_extract_query(spark, tables_dir, cfg), cfg).select(
        "opa_account_num", "opa_owner", *ts_names)


def license_status_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return license_status(license_extract_query(spark, tables_dir, cfg), cfg)


def business_names_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return business_names(license_extract_query(spark, tables_dir, cfg))


def license_profile_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return license_profile(license_extract_query(spark, tables_dir, cfg), cfg)


def license_status_by_type_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return license_status_by_type(license_extract_query(spark, tables_dir, cfg))


def active_license_past_expiry_query(spark: SparkSession, tables_dir: str,
                                     cfg: ReportConfig = DEFAULT) -> DataFrame:
    return active_license_past_expiry(CityTables(spark, tables_dir).business_licenses, cfg)


def owner_portfolio_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return owner_portfolio(license_extract_query(spark, tables_dir, cfg))


def license_issuance_trend_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return license_issuance_trend(CityTables(spark, tables_dir).business_licenses, cfg)
