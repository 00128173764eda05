"""Looking up what happened before or after each row, without pairing rows with events.

Rows and events of a key are stacked and sorted by time once, and a running
minimum or maximum carries the events' values to the rows. The sorted stack is cut into
slices of similar size wherever the keys lie, so a key with a large share of all rows is
spread over many tasks; what its other slices hold is passed on as one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.session import materialize


def carry_extremes(rows: DataFrame, events: DataFrame, key: str, time: str, values: Sequence[str],
                   later: bool = False, partitions: int | None = None) -> DataFrame:
    """Adds ``values``: the largest of each among the events of the row's key up to the row's time.

    With ``later``, the smallest of each among the events from the row's time
    on. ``events`` has the columns ``key``, ``time`` and ``values``; events at exactly the row's
    time count, null values don't. Every row stays once; a row without a key or a time, or
    without such an event, gets nulls. A struct of time and id as value gives the next event.
    """
    best = F.min if later else F.max
    known = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    moments = known.groupBy(key, time).agg(*[best(v).alias(v) for v in values])
    types = dict(moments.select(*values).dtypes)
    stack = rows.select(F.col(key), F.col(time), F.struct(*[F.col(c) for c in rows.columns]).alias("_row"),
                        *[F.lit(None).cast(types[v]).alias(f"_{v}") for v in values]).unionByName(
        moments.select(key, time, F.lit(None).cast(rows.schema).alias("_row"),
                       *[F.col(v).alias(f"_{v}") for v in values]))
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, as a second computation could cut the slices elsewhere
    sliced = materialize(stack.repartitionByRange(n, key, time).withColumn("_slice", F.spark_partition_id()))

    # events first among equal times, so that they count for rows of the same time
    order = [F.col(time).desc() if later else F.col(time).asc(), F.col("_row").isNotNull()]
    so_far = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = sliced.withColumns({f"_{v}": best(f"_{v}").over(so_far) for v in values}).where(F.col("_row").isNotNull())

    # only the first and the last key of a slice reach into others, so these are two rows a slice at most
    ends = sliced.where(F.col(key).isNotNull()).groupBy(key, "_slice").agg(*[best(f"_{v}").alias(f"_{v}") for v in values])
    ends = ends.withColumn("_slices", F.count(F.lit(1)).over(Window.partitionBy(key))).where(F.col("_slices") > 1)
    passed = Window.partitionBy(key).orderBy(F.col("_slice").desc() if later else F.col("_slice").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    handed = ends.select(F.col(key).alias("_key"), F.col("_slice").alias("_at"),
                         *[best(f"_{v}").over(passed).alias(f"_passed_{v}") for v in values])
    joined = within.join(F.broadcast(handed), (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_at")), "left")
    pick = F.least if later else F.greatest
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    return joined.select("_row.*", *[F.when(dated, pick(f"_{v}", f"_passed_{v}")).alias(v) for v in values])


def running_totals(amounts: DataFrame, key: str, time: str, values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """For each key and time of ``amounts``, the sums of ``values`` up to that time, rows at exactly that time included.

    One row per key and time. Rows without a key or a time are left out, and null values count as 0.
    """
    moments = amounts.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    n = partitions or int(amounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, as a second computation could cut the slices elsewhere
    sliced = materialize(moments.repartitionByRange(n, key, time).withColumn("_slice", F.spark_partition_id()))
    so_far = Window.partitionBy(key, "_slice").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = sliced.withColumns({v: F.sum(v).over(so_far) for v in values})

    # keys that reach over several slices are two a slice at most
    parts = sliced.groupBy(key, "_slice").agg(*[F.sum(v).alias(v) for v in values])
    parts = parts.withColumn("_slices", F.count(F.lit(1)).over(Window.partitionBy(key))).where(F.col("_slices") > 1)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = parts.select(F.col(key).alias("_key"), F.col("_slice").alias("_at"), *[F.sum(v).over(before).alias(f"_{v}") for v in values])
    joined = within.join(F.broadcast(handed), (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_at")), "left")
    return joined.select(key, time, *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
