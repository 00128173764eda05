"""Bringing a stored property report up to date by recomputing only the accounts that changed.

An account's report rows depend on its own licenses, complaints, investigations
and violations, on the service requests that its complaints name, and on the
run date only through which of these rows are recent. Each run therefore stores a digest of
these rows per account beside the report. The next run makes the digests anew, one
aggregation over the tables, and rebuilds the report for the accounts whose digests differ. That
finds added, changed and deleted rows alike, and rows that the look-back has left behind.
Of investigations and violations the report needs only counts per account, so these are counted once,
for the digests and the report; the requests that complaints can name are also picked out once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.plans.complaints import complaint_extract, service_request_extract, with_request_versions
from parcelwatch.plans.enforcement import investigation_counts, violation_counts
from parcelwatch.plans.licenses import license_extract
from parcelwatch.plans.report import ReportInputs
from parcelwatch.session import materialize
from parcelwatch.sinks.pointer import current, switch_to
from parcelwatch.sources.tables import CITY_TABLES, CityTables

_DIGEST_PRIME = 2_147_483_647


class RunTables(CityTables):
    """City tables with what the digests and the report both need stored: the extracted requests and the counts per account."""

    def __init__(self, tables: CityTables, cfg: ReportConfig = DEFAULT):
        super().__init__(tables.spark, tables.base_dir)
        self._frames = {name: tables[name] for name in CITY_TABLES}
        # the extract keeps the columns that it is picked by, so it may be extracted again
        self._frames["public_cases_fc"] = materialize(service_request_extract(tables.public_cases_fc, cfg))
        self.investigation_counts = materialize(investigation_counts(tables.case_investigations, cfg))
        self.violation_counts = materialize(violation_counts(tables.violations, cfg))


def account_digests(tables: RunTables, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per account, a digest of all that its report rows are made from, whatever the order of the rows.

    Settings other than the run date are part of it, so changing them changes every account.
    """
    requests = service_request_extract(tables.public_cases_fc, cfg)
    read = {
        "license": license_extract(tables.business_licenses, cfg),
        "complaint": with_request_versions(complaint_extract(tables.complaints, cfg), requests),
        "investigation": tables.investigation_counts,
        "violation": tables.violation_counts,
    }
    settings = repr(cfg.with_as_of(dt.date(2000, 1, 1)))
    rows = reduce(DataFrame.unionByName, (
        part.where(F.col("opa_account_num").isNotNull()).select(
            "opa_account_num", *[F.xxhash64(F.lit(f"{seed} {source} {settings}"), *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in part.columns]).alias(seed) for seed in ("a", "b")])
        for source, part in read.items()))
    return rows.groupBy("opa_account_num").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("a").alias("mixed"), F.sum(F.pmod("b", F.lit(_DIGEST_PRIME))).alias("total"))


class AccountTables(CityTables):
    """City tables cut down to the rows that the report of some accounts is made from."""

    def __init__(self, tables: CityTables, accounts: DataFrame):
        super().__init__(tables.spark, tables.base_dir)
        for name in ("business_licenses", "complaints", "case_investigations", "violations"):
            self._frames[name] = tables[name].join(accounts, "opa_account_num", "left_semi")
        named = self.complaints.select(F.col("ticket_num_311").alias("_ticket"))
        requests = tables.public_cases_fc
        self._frames["public_cases_fc"] = requests.join(named, requests["service_request_id"].cast("string") == named["_ticket"], "left_semi")


def refresh_report(tables: CityTables, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report as of ``cfg.as_of``, made from the one stored in ``folder`` and the accounts that changed since.

    The first run builds all of it. Each run writes into a subfolder of its own, with the accounts it
    recomputed under ``recomputed``, and becomes current when it is complete, so a run that fails leaves the
    report before it in place. Where no account changed, the report stays as it is.
    """
    spark, tables = tables.spark, RunTables(tables, cfg)
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    account_digests(tables, cfg).write.parquet(f"{run}/digests")
    digests = spark.read.parquet(f"{run}/digests")
    try:
        last = current(spark, folder)
    except AnalysisException:
        last = None
    if last is None:
        recomputed = digests.select("opa_account_num")
    else:
        before = spark.read.parquet(f"{last}/digests")
        # an account has one digest in each, so what is in both comes twice
        recomputed = (digests.unionByName(before).groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("runs")).where(F.col("runs") == 1)
                      .select("opa_account_num").distinct())
    recomputed.write.parquet(f"{run}/recomputed")
    recomputed = spark.read.schema(recomputed.schema).parquet(f"{run}/recomputed")
    if last is not None and recomputed.isEmpty():
        return spark.read.parquet(f"{last}/report")
    report = ReportInputs(AccountTables(tables, recomputed) if last else tables, cfg, tables.investigation_counts, tables.violation_counts).report()
    if last is not None:
        report = spark.read.parquet(f"{last}/report").join(recomputed, "opa_account_num", "left_anti").select(*report.columns).unionByName(report)
    report.write.parquet(f"{run}/report")
    switch_to(spark, folder, run)
    return spark.read.parquet(f"{run}/report")
