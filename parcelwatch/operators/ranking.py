"""Exact global ranking without funnelling every row through one task.

A window with no PARTITION BY would move the whole input into a single
partition. Instead the rows are range-partitioned and sorted by the ranking
order, each partition numbers its own rows, and a tiny table of per-partition
row counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.session import materialize


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1..n in ``order``, which must be a total order over the rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored, as a second computation could split the rows elsewhere
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(within))
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
