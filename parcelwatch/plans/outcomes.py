"""What complaints led to, what complained-about properties were licensed for, and each property's whole record in order.

All jobs relate records of one account by time, with ``operators.timeline`` so
that busy accounts need neither a pairing of rows nor a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import elapsed_micros, parse_text_timestamp, whole_days
from parcelwatch.operators.timeline import carry_extremes, running_totals
from parcelwatch.plans.complaints import ComplaintInputs
from parcelwatch.plans.enforcement import violations_current
from parcelwatch.session import materialize
from parcelwatch.sources.tables import CityTables

END_OF_TIME = "9999-12-31 00:00:00"


def complaint_enforcement_outcomes(cohort_rows: DataFrame, investigations: DataFrame, violations: DataFrame) -> DataFrame:
    """Each complaint with the next investigation completed and the next violation case opened at its property.

    'Next' is the earliest at or after the complaint's date, of equally early ones the
    smallest row id. Several complaints may lead to the same one.
    """
    complaints = cohort_rows.select(F.col("cartodb_id").alias("complaint_id"), "opa_account_num", "complaintdate")

    def events(table: DataFrame, date: str, name: str) -> DataFrame:
        return table.select("opa_account_num", F.col(date).alias("complaintdate"),
                            F.struct(F.col(date).alias("date"), F.col("cartodb_id").alias("id")).alias(name))

    both = events(investigations, "investigationcompleted", "investigation").unionByName(
        events(violations, "casecreateddate", "violation"), allowMissingColumns=True)
    found = carry_extremes(complaints, both, "opa_account_num", "complaintdate", ["investigation", "violation"], later=True)
    return found.select(
        "complaint_id", "opa_account_num", "complaintdate",
        F.col("investigation.id").alias("investigation_id"), F.col("investigation.date").alias("investigationcompleted"),
        F.col("violation.id").alias("violation_id"), F.col("violation.date").alias("casecreateddate"))


def complaints_outside_license(cohort_rows: DataFrame, licenses: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Complaints at times when their property held no license of the relevant types.

    A license holds from its first issue to its expiration, both included, or for good
    without one. A complaint is covered when the latest end among the licenses issued by
    then is not past. ``last_expiration`` is the latest one before the complaint.
    """
    relevant = licenses.where(F.col("licensetype").isin(*cfg.license_types))
    issued = relevant.select(
        "opa_account_num", F.col("initialissuedate").alias("complaintdate"),
        F.coalesce("expirationdate", F.lit(END_OF_TIME).cast("timestamp_ntz")).alias("held_until"))
    # an expiration counts for complaints after it, not for those at the same instant
    expired = relevant.select(
        "opa_account_num", (F.col("expirationdate") + F.expr("INTERVAL 1 MICROSECOND")).alias("complaintdate"),
        F.col("expirationdate").alias("last_expiration"))
    complaints = cohort_rows.select("cartodb_id", "opa_account_num", "complaintcodename", "complaintdate")
    found = carry_extremes(complaints, issued.unionByName(expired, allowMissingColumns=True), "opa_account_num",
                           "complaintdate", ["held_until", "last_expiration"])
    outside = found.where(F.col("held_until").isNull() | (F.col("held_until") < F.col("complaintdate")))
    return outside.select("cartodb_id", "opa_account_num", "complaintcodename", "complaintdate", "last_expiration",
                          whole_days(elapsed_micros("last_expiration", "complaintdate")).alias("days_since_expiration"))


def property_timeline(cohort: DataFrame, licenses: DataFrame, complaints: DataFrame, investigations: DataFrame,
                      violations: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Licenses, complaints, investigations and violations of each cohort account in one dated sequence.

    Events of any age take part; those without a valid date are left out. ``position``
    numbers an account's events by time, kind and row id. ``open_violations`` is how many
    violations were open once everything at the event's time had happened.
    """
    relevant = licenses.where(F.col("licensetype").isin(*cfg.license_types))
    codes = F.col("complaintcodename")
    reported = complaints.where(codes.isNotNull() & ~codes.isin(*cfg.excluded_codes)).select(
        "cartodb_id", "opa_account_num", "complaintcodename", parse_text_timestamp("complaintdate").alias("complaintdate"))

    def events(rows: DataFrame, name: str, date: str, detail: str, closed: str | None = None) -> DataFrame:
        return rows.select("opa_account_num", F.col(date).alias("event_time"), F.lit(name).alias("event"),
                           F.col("cartodb_id").alias("source_id"), F.col(detail).alias("detail"),
                           (F.col(closed) if closed else F.lit(None).cast("timestamp_ntz")).alias("closed"))

    every = (events(relevant, "license", "initialissuedate", "licensetype")
             .unionByName(events(reported.dropDuplicates(["cartodb_id"]), "complaint", "complaintdate", "complaintcodename"))
             .unionByName(events(investigations, "investigation", "investigationcompleted", "investigationtype"))
             .unionByName(events(violations_current(violations), "violation", "casecreateddate", "caseprioritydesc",
                                 "violationresolutiondate")))
    dated = materialize(every.where(F.col("event_time").isNotNull()).join(cohort.select("opa_account_num"), "opa_account_num", "left_semi"))

    opened = dated.select("opa_account_num", "event_time", F.lit(1).alias("events"), (F.col("event") == "violation").cast("int").alias("open_violations"))
    # a violation resolved before it was opened is never open
    ended = dated.where("closed IS NOT NULL").select(
        "opa_account_num", F.greatest("event_time", "closed").alias("event_time"), F.lit(0).alias("events"), F.lit(-1).alias("open_violations"))
    totals = running_totals(opened.unionByName(ended), "opa_account_num", "event_time", ["events", "open_violations"])
    moment = Window.partitionBy("opa_account_num", "event_time")
    later = F.row_number().over(moment.orderBy(F.col("event").desc(), F.col("source_id").desc())) - 1
    return dated.withColumn("later", later).join(totals, ["opa_account_num", "event_time"]).select(
        "opa_account_num", (F.col("events") - F.col("later")).cast("bigint").alias("position"), "event_time", "event", "source_id",
        "detail", F.col("open_violations").cast("bigint").alias("open_violations"))


# Runnable jobs over a folder of city tables.

def complaint_enforcement_outcomes_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return complaint_enforcement_outcomes(ComplaintInputs(t, cfg).cohort_complaints, t.case_investigations, t.violations)


def complaints_outside_license_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return complaints_outside_license(ComplaintInputs(t, cfg).cohort_complaints, t.business_licenses, cfg)


def property_timeline_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return property_timeline(ComplaintInputs(t, cfg).cohort, t.business_licenses, t.complaints, t.case_investigations, t.violations, cfg)
