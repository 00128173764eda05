"""Which licensed properties are likely to be cited for a violation in the coming year.

A logistic model learns from the years before a cutoff date: what stood on record
about each property at the start of such a year, and whether it was cited in it.
Features are counts of dated events only, never a present status, so a score depends on
nothing that happened from the cutoff on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import count_where, parse_text_timestamp, ts_literal
from parcelwatch.session import materialize
from parcelwatch.sources.tables import CityTables

#: Days before a date whose events count, the long and the recent past.
WINDOWS = (1460, 365)
#: Years before the cutoff that the model learns from.
TRAINING_YEARS = 3
SOURCES = ("violations", "investigations", "complaints")
FEATURES = tuple(f"{source}_{days}" for source in SOURCES for days in WINDOWS)


def year_after(day: dt.date, years: int = 1) -> dt.date:
    """The same day ``years`` later (earlier if negative), 28 February for a leap day."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def _between(at: Column | str, start: dt.date, end: dt.date) -> Column:
    at = F.col(at) if isinstance(at, str) else at
    return (at >= ts_literal(start)) & (at < ts_literal(end))


def account_years(tables: CityTables, days: list[dt.date], cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per licensed account and start date: counts of past events, and whether it was ``violated`` in the year after.

    An account has a row for each date that a relevant license was issued before. Each table is aggregated once for all dates.
    """
    events = {
        "violations": tables.violations.select("opa_account_num", F.col("casecreateddate").alias("at")),
        "investigations": tables.case_investigations.select("opa_account_num", F.col("investigationcompleted").alias("at")),
        "complaints": tables.complaints.dropDuplicates(["cartodb_id"]).select("opa_account_num", parse_text_timestamp("complaintdate").alias("at")),
    }
    licensed = tables.business_licenses.where(F.col("licensetype").isin(*cfg.license_types) & F.col("opa_account_num").isNotNull())
    rows = licensed.groupBy("opa_account_num").agg(F.min("initialissuedate").alias("first_issue"))
    for source, table in events.items():
        counts = [count_where(_between("at", day - dt.timedelta(days=n), day)).alias(f"{source}_{n}_{i}")
                  for i, day in enumerate(days) for n in WINDOWS]
        if source == "violations":
            counts += [count_where(_between("at", day, year_after(day))).alias(f"cited_{i}") for i, day in enumerate(days)]
        rows = rows.join(table.where(F.col("at").isNotNull()).groupBy("opa_account_num").agg(*counts), "opa_account_num", "left")
    years = [F.struct(F.lit(day).alias("start"), (F.col("first_issue") < ts_literal(day)).alias("licensed"),
                      *[F.coalesce(f"{name}_{i}", F.lit(0)).alias(name) for name in FEATURES],
                      (F.coalesce(f"cited_{i}", F.lit(0)) > 0).alias("violated")) for i, day in enumerate(days)]
    return rows.select("opa_account_num", F.inline(F.array(*years))).where("licensed").drop("licensed")


def violation_risk_scores(rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """``probability`` that an account is cited in the year from ``cutoff`` on, learned from ``rows`` of earlier years.

    Training rows are first counted by their rounded features, which leaves a table that stays small however
    many accounts there are; sorted, it gives the same model in every run. Where the earlier years
    hold only one outcome, or none, its share (or a half) is everyone's probability.
    """
    scale = {name: F.log1p(name) for name in FEATURES}
    past = rows.where(F.col("start") < F.lit(cutoff)).select(
        F.col("violated").cast("int").alias("label"), *[(F.round(4 * x) / 4).alias(name) for name, x in scale.items()])
    counted = past.groupBy("label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    training = materialize(counted.coalesce(1).sortWithinPartitions("label", *FEATURES))
    present = rows.where(F.col("start") == F.lit(cutoff)).select("opa_account_num", "violated", *[x.alias(name) for name, x in scale.items()])
    outcomes = [r["label"] for r in training.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return present.select("opa_account_num", F.lit(float(outcomes[0]) if outcomes else 0.5).alias("probability"), "violated")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(assembler.transform(training).coalesce(1))
    scored = model.transform(assembler.transform(present))
    return scored.select("opa_account_num", vector_to_array("probability")[1].alias("probability"), "violated")


def violation_risk_scores_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Risk of a violation in the year after ``cutoff`` for every property licensed before it."""
    days = [year_after(cutoff, -n) for n in range(TRAINING_YEARS + 1)]
    return violation_risk_scores(materialize(account_years(CityTables(spark, tables_dir), days, cfg)), cutoff)
