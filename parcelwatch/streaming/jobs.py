"""Streaming jobs over city tables that arrive as a stream of delivered files.

- Current service requests: each micro-batch is upserted into the current
  table keyed by request id (latest ``updated_datetime`` wins), so a late,
  older version never replaces a newer one.
- Weekly violation counts: stateful de-duplication of (week, priority,
  violation number) followed by a running count per (week, priority); no
  watermark, so late records still count in their own week. The state (one
  small entry per distinct triple) lives in RocksDB on executor disk.
- Indicator alerts: indicator complaints at unlicensed accounts, de-duplicated
  by row id, aggregated per account; an alert row is logged the first time an
  account appears.
- Complaint service-request share: complaints and requests arrive in one
  unioned stream; each micro-batch lands both sides and recomputes the share
  only for the accounts the batch touched, whichever side arrived first,
  reading only the landed buckets of those accounts and their tickets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import week_monday
from parcelwatch.operators.upsert import existing_table, read_buckets, upsert_latest
from parcelwatch.plans import complaints as cmp
from parcelwatch.plans import licenses as lic
from parcelwatch.plans.landing import CURRENT_REQUEST_COLUMNS, REQUEST_ORDER
from parcelwatch.session import materialize
from parcelwatch.streaming.sink import BATCH, read_arrivals, read_table, run_stream, upsert_batches


def current_requests(spark: SparkSession, arrivals: str, work: str) -> DataFrame:
    """Keeps the current table (one row per request) up to date from arriving request files."""
    table = os.path.join(work, "table")
    stream = read_arrivals(spark, arrivals, "public_cases_fc").select(*CURRENT_REQUEST_COLUMNS)
    run_stream(stream, upsert_batches(table, ["service_request_id"], REQUEST_ORDER), os.path.join(work, "checkpoint"))
    return read_table(spark, table, stream.schema)


def open_requests_by_service(current: DataFrame) -> DataFrame:
    """Current requests and open ones per service name."""
    return current.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "Open").cast("bigint").alias("open_requests"))


def weekly_violation_counts(spark: SparkSession, arrivals: str, work: str) -> DataFrame:
    """Distinct violation numbers per (Monday of creation week, priority), kept current."""
    table = os.path.join(work, "table")
    rows = (read_arrivals(spark, arrivals, "violations").where(F.col("casecreateddate").isNotNull())
            .select(week_monday("casecreateddate").alias("week"), "caseprioritydesc", "violationnumber"))
    counts = (rows.dropDuplicates(["week", "caseprioritydesc", "violationnumber"])
              .groupBy("week", "caseprioritydesc").agg(F.count(F.lit(1)).alias("violations")))
    run_stream(counts, upsert_batches(table, ["week", "caseprioritydesc"]), os.path.join(work, "checkpoint"),
               output_mode="update")
    return read_table(spark, table).select("week", "caseprioritydesc", "violations")


def _extract_stream(stream: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The complaint extract on a stream, without its de-duplication (done statefully by callers)."""
    return cmp.complaint_extract_rows(stream, cfg)


def indicator_alerts(spark: SparkSession, licenses: DataFrame, arrivals: str, work: str,
                     cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per unlicensed account with indicator complaints: first complaint, its date, and the count.

    The per-account state lives in the stream's state store; each batch's
    changed accounts are upserted into the alert table, and accounts seen for
    the first time are appended to the alert log under the batch id. What
    earlier batches logged tells them apart, so a batch replayed after a stop
    logs the same alerts again in place of its own, however far it had come.
    """
    table, log = os.path.join(work, "table"), os.path.join(work, "alerts")
    licensed = cmp.licensed_accounts(lic.license_extract(licenses, cfg))
    rows = (_extract_stream(read_arrivals(spark, arrivals, "complaints"), cfg)
            .where(F.col("opa_account_num").isNotNull() & F.col("complaintcodename").isin(*cfg.indicator_codes))
            .join(licensed, "opa_account_num", "left_anti"))
    per_account = rows.dropDuplicates(["cartodb_id"]).groupBy("opa_account_num").agg(
        F.min(F.struct("cartodb_id", "complaintdate")).alias("_first"),
        F.count(F.lit(1)).alias("indicator_complaints"))
    state = per_account.select("opa_account_num", F.col("_first.cartodb_id").alias("first_complaint_id"),
                               F.col("_first.complaintdate").alias("first_complaint_date"), "indicator_complaints")
    upsert = upsert_batches(table, ["opa_account_num"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        logged = T.StructType([batch.schema["opa_account_num"], T.StructField("alert_batch", T.LongType())])
        earlier = existing_table(batch.sparkSession, log, logged)
        fresh = batch
        if earlier is not None:
            known = earlier.where(F.col("alert_batch") < batch_id).select("opa_account_num")
            fresh = batch.join(known, "opa_account_num", "left_anti").checkpoint(eager=True)
        (fresh.withColumn("alert_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("alert_batch").parquet(log))
        upsert(batch, batch_id)

    run_stream(state, on_batch, os.path.join(work, "checkpoint"), output_mode="update")
    return read_table(spark, table).select("opa_account_num", "first_complaint_id", "first_complaint_date",
                                           "indicator_complaints")


def complaint_311_share_stream(spark: SparkSession, licenses: DataFrame, complaint_arrivals: str,
                               request_arrivals: str, work: str, cfg: ReportConfig = DEFAULT,
                               buckets: int = 64) -> DataFrame:
    """The per-account complaint count and service-request share, maintained as both sides arrive.

    Complaint and request rows never change once delivered (a row id names
    one row), so each side is landed in tables bucketed by the column it is
    looked up by: complaints by account and, for those naming a ticket, by
    ticket; requests by request id. A micro-batch then reads only the bucket
    folders of the accounts and tickets it touches, not the landed history.
    """
    by_account, by_ticket = os.path.join(work, "complaints_by_account"), os.path.join(work, "complaints_by_ticket")
    by_request = os.path.join(work, "requests_by_id")
    table = os.path.join(work, "table")
    licensed = cmp.licensed_accounts(lic.license_extract(licenses, cfg)).cache()

    c = _extract_stream(read_arrivals(spark, complaint_arrivals, "complaints"), cfg)
    r = cmp.service_request_extract(read_arrivals(spark, request_arrivals, "public_cases_fc"), cfg)
    c_cols, r_cols = c.columns, r.columns
    unioned = (c.select(F.lit("c").alias("side"), F.struct(*c_cols).alias("c"),
                        F.lit(None).cast(r.select(F.struct(*r_cols)).schema[0].dataType).alias("r"))
               .unionByName(r.select(F.lit("r").alias("side"),
                                     F.lit(None).cast(c.select(F.struct(*c_cols)).schema[0].dataType).alias("c"),
                                     F.struct(*r_cols).alias("r"))))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = materialize(batch)
        new_c = batch.where(F.col("side") == "c").select("c.*")
        new_r = batch.where(F.col("side") == "r").select("r.*")
        ticket_cols = ["cartodb_id", "opa_account_num", "ticket_num_311"]
        upsert_latest(new_c, by_account, ["cartodb_id"], ["cartodb_id"], buckets, ["opa_account_num"])
        upsert_latest(new_c.where(F.col("ticket_num_311").isNotNull()).select(*ticket_cols), by_ticket,
                      ["cartodb_id"], ["cartodb_id"], buckets, ["ticket_num_311"])
        upsert_latest(new_r, by_request, ["cartodb_id"], ["cartodb_id"], buckets, ["request_id_text"])

        tickets = new_r.select(F.col("request_id_text").alias("ticket_num_311")).distinct()
        linked = read_buckets(session, by_ticket, new_c.select(*ticket_cols).schema, tickets, ["ticket_num_311"],
                              buckets).join(tickets, "ticket_num_311", "left_semi")
        touched = (new_c.select("opa_account_num").unionByName(linked.select("opa_account_num"))
                   .where(F.col("opa_account_num").isNotNull()).distinct().checkpoint(eager=True))
        rows = read_buckets(session, by_account, new_c.schema, touched, ["opa_account_num"], buckets).join(
            touched, "opa_account_num", "left_semi")
        flagged = (rows.where(F.col("complaintcodename").isin(*cfg.indicator_codes)).select("opa_account_num")
                   .distinct().join(licensed, "opa_account_num", "left_anti"))
        cohort = licensed.join(touched, "opa_account_num", "left_semi").unionByName(flagged)
        cohort_rows = rows.join(cohort, "opa_account_num", "left_semi").checkpoint(eager=True)
        wanted = (cohort_rows.where(F.col("ticket_num_311").isNotNull())
                  .select(F.col("ticket_num_311").alias("request_id_text")).distinct())
        requests = read_buckets(session, by_request, new_r.schema, wanted, ["request_id_text"], buckets).join(
            wanted, "request_id_text", "left_semi")
        share = cmp.complaint_311_share(cohort_rows, requests)
        upsert_latest(share.withColumn(BATCH, F.lit(batch_id).cast("bigint")), table, ["opa_account_num"], [BATCH])

    run_stream(unioned, on_batch, os.path.join(work, "checkpoint"))
    return read_table(spark, table).select("opa_account_num", "number_complaints", "perc_311")
