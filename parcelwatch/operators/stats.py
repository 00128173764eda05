"""Statistics computed as single aggregations over a DataFrame.

Correlations and least-squares fits need only sums over the rows, so each is
one ``agg`` (partial aggregation on every executor, one small result row);
only the fixed-size result is handled on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson r and n for every pair (a before b in ``variables``), over pairwise-complete rows.

    r is null when n < 2 or either variance is 0. All pairs come from one
    aggregation and are turned into rows with ``inline``.
    """
    pairs = list(combinations(variables, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{i}"), F.regr_sxy(ya, xb).alias(f"sxy{i}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{i}"), F.regr_syy(ya, xb).alias(f"syy{i}")]
    sums = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{k}{i}") for k in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"),
                             n.cast("bigint").alias("n")))
    return sums.select(F.inline(F.array(*rows)))


# Cumulative Poisson probabilities of mean 1: how often a row is drawn when as many are drawn as there are.
POISSON_1 = tuple(sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(10))


def correlation_limits(df: DataFrame, key: str, variables: Sequence[str], draws: int = 1000, tail: float = 0.025) -> DataFrame:
    """``pairwise_correlations`` with bootstrap limits ``low`` and ``high``, null where r is.

    Each of ``draws`` samples takes every row as often as a Poisson number says that is
    fixed by ``key`` and the sample's number, so all samples come from one pass and are the same in
    every run. The limits cut off a share ``tail`` of the samples' correlations on either side; samples without a
    defined one are ignored.
    """
    pairs = list(combinations(variables, 2))
    share = (F.pmod(F.xxhash64(F.col(key), F.col("_draw")), F.lit(2**40)) + 0.5) / 2.0**40
    times = F.size(F.filter(F.array(*map(F.lit, POISSON_1)), lambda limit: limit <= share))
    drawn = df.select(key, *variables).withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).repartition(key, "_draw")
    drawn = drawn.withColumn("_times", times).where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("_a"), F.col(b).cast("double").alias("_b"))
                      for a, b in pairs])
    samples = drawn.select("_draw", F.inline(cells)).where("_a IS NOT NULL AND _b IS NOT NULL").groupBy("_draw", "col_a", "col_b").agg(
        F.regr_sxy("_a", "_b").alias("_sxy"), (F.regr_sxx("_a", "_b") * F.regr_syy("_a", "_b")).alias("_spread"))
    # rounded, as sums depend on the rows' order in their last digits
    samples = samples.where("_spread > 0").withColumn("_r", F.round(F.col("_sxy") / F.sqrt("_spread"), 12))
    limits = samples.groupBy("col_a", "col_b").agg(F.percentile("_r", F.array(F.lit(tail), F.lit(1 - tail))).alias("_limits"))
    found = pairwise_correlations(df, variables).join(limits, ["col_a", "col_b"], "left")
    low, high = (F.when(F.col("r").isNotNull(), F.col("_limits")[i]) for i in (0, 1))
    return found.select("col_a", "col_b", "r", "n", low.alias("low"), high.alias("high"))


def least_squares(df: DataFrame, target: str, features: Sequence[str], min_rows: int) -> DataFrame:
    """Ordinary least squares of ``target`` on an intercept and ``features``.

    One aggregation gathers the normal equations (X'X and X'y over complete
    rows); the (k+1)-square system is solved on the driver. Returns
    (term, estimate, n), or no rows when fewer than ``min_rows`` rows qualify.
    """
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    complete = df.where(F.col(target).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    row = complete.agg(*aggs).first()
    n = int(row["n"])
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    terms = ["intercept", *features]
    spark = df.sparkSession
    if n < min_rows:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        xty[i] = row[f"xy_{i}"]
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return spark.createDataFrame([(t, float(b), n) for t, b in zip(terms, beta)], schema)


def getis_ord(values: DataFrame, neighbours: DataFrame, area: str, variable: str, value: str) -> DataFrame:
    """Getis-Ord Gi* of every area and variable: how far the values around it lie from the overall mean.

    ``values`` has a row per area and variable, ``neighbours`` (``area``, ``neighbour``) both directions of each
    pair. Areas where a variable is null take no part in it. Adds ``neighbours`` and ``z``, which
    is null where all values are equal or an area neighbours all others.
    """
    known = values.where(F.col(value).isNotNull()).select(area, variable, F.col(value).cast("double").alias(value))
    overall = known.groupBy(variable).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"),
        (F.min(value) == F.max(value)).alias("_flat"))
    beside = neighbours.join(known.select(F.col(area).alias("neighbour"), variable, F.col(value).alias("_beside")), "neighbour")
    around = beside.groupBy(area, variable).agg(F.count(F.lit(1)).alias("_w"), F.sum("_beside").alias("_sum"))
    rows = known.join(around, [area, variable], "left").join(overall, variable)
    n, w = F.col("_n"), F.coalesce("_w", F.lit(0)) + 1
    spread = F.col("_sd") * F.sqrt((n * w - w * w) / (n - 1))
    z = (F.col(value) + F.coalesce("_sum", F.lit(0.0)) - w * F.col("_mean")) / spread
    return rows.select(area, variable, value, (w - 1).alias("neighbours"), F.when(~F.col("_flat") & (w < n), z).alias("z"))


def survival_curve(waits: DataFrame, group: str, wait: str, ended: str) -> DataFrame:
    """Kaplan-Meier curves: per group and time at which a wait ended, the share that waits longer.

    ``ended`` is false for waits that were still going on when last seen; these
    count as waiting up to then. Returns ``group``, ``wait``, ``at_risk`` (waits of at least
    that length), ``ended`` (those that ended then) and ``waiting_share``. Waits are counted
    first, so the running steps see one row per group and length.
    """
    counts = waits.groupBy(group, wait).agg(F.count(F.lit(1)).alias("_n"), F.count_if(ended).alias("_ended"))
    onward = Window.partitionBy(group).orderBy(F.col(wait).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.withColumn("at_risk", F.sum("_n").over(onward)).where("_ended > 0")
    so_far = Window.partitionBy(group).orderBy(wait).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("_ended") / F.col("at_risk")).over(so_far)
    return steps.select(group, wait, "at_risk", F.col("_ended").alias(ended), share.alias("waiting_share"))


# Two-sided 95% standard normal quantile.
Z_95 = 1.959963984540054


def poisson_count_interval(count: Column | str, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper confidence limits of a Poisson mean, given an observed count.

    Byar's closed-form approximation, for every count: within 1% of the exact
    limits but for the lower limit of counts under 10, which is somewhat lower.
    """
    k = (F.col(count) if isinstance(count, str) else count).cast("double")

    def limit(n: Column, side: int) -> Column:
        return n * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * n) + F.lit(side * z) / (F.lit(3.0) * F.sqrt(n)), 3)

    lower = F.when(k > 0, limit(k, -1)).when(k == 0, F.lit(0.0))
    return lower, F.when(k >= 0, limit(k + F.lit(1.0), 1))


def rate_with_interval(count: str, exposure: str, name: str, z: float = Z_95) -> list[Column]:
    """``name``, ``name_low`` and ``name_high``: count per unit of exposure and its Poisson limits.

    All three are null where the exposure is 0 or null.
    """
    low, high = poisson_count_interval(count, z)
    n = F.col(exposure).cast("double")
    ok = n > 0
    return [F.when(ok, F.col(count).cast("double") / n).alias(name),
            F.when(ok, low / n).alias(f"{name}_low"),
            F.when(ok, high / n).alias(f"{name}_high")]
