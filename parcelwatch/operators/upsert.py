"""Keyed upsert into a Parquet table: keep the latest version of every key.

The table is hash-partitioned into a fixed number of bucket folders by key.
An upsert merges the incoming rows only with the buckets they touch, and
replaces just those bucket folders (dynamic partition overwrite). Merging is
"latest by an ordering", which is idempotent: applying the same rows twice,
or again after a failed attempt, gives the same table.

The bucket may instead be a hash of other columns (``bucket_by``), as long
as they never change for a key: a table of immutable rows keyed by row id
can be bucketed by the column it is looked up by, and ``read_buckets`` then
opens only the bucket folders that a set of lookup values falls in.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.operators.aggregates import latest_per_key

BUCKET = "_bucket"
DEFAULT_BUCKETS = 16


def existing_table(spark, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_upserted(spark, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table written by ``upsert_latest`` (possibly still empty), without the bucket column."""
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(full).parquet(path).drop(BUCKET)


def bucket_of(columns: Sequence[Column | str], buckets: int) -> Column:
    """The bucket number (0 .. buckets-1) of the values in ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def read_buckets(spark, path: str, schema: T.StructType, lookup: DataFrame, lookup_cols: Sequence[str],
                 buckets: int) -> DataFrame:
    """The rows of an upserted table in the buckets that the ``lookup`` values fall in.

    ``lookup_cols`` name the lookup's columns that correspond, in order, to
    the table's ``bucket_by`` columns (same types). Only the distinct bucket
    numbers reach the driver (at most ``buckets`` values); the filter on the
    partition column prunes every other bucket folder from the scan. The
    caller still joins the result to ``lookup`` to keep only matching rows.
    """
    touched = [r[0] for r in lookup.select(bucket_of(lookup_cols, buckets).alias(BUCKET)).distinct().collect()]
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    try:
        table = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return table.where(F.col(BUCKET).isin(touched)).drop(BUCKET)


def _by_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """``rows`` with each bucket in few partitions, all of them together about as many as the session's shuffles have.

    Otherwise every task writes a file into every bucket folder, and their number grows with the
    tasks times the buckets.
    """
    parts = ceil(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / buckets)
    return rows.repartition(F.col(BUCKET), F.pmod(F.xxhash64(*keys), F.lit(parts)))


def upsert_latest(updates: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                  buckets: int = DEFAULT_BUCKETS, bucket_by: Sequence[str] | None = None) -> DataFrame:
    """Merges ``updates`` into the table at ``path`` and returns the table (without the bucket column).

    For each key the row greatest by ``order`` wins, whether it was already
    stored or arrives now; a late, older version never replaces a newer one.
    Rows are bucketed by ``bucket_by`` (default: the keys), whose values must
    be the same in every version of a key.
    """
    spark = updates.sparkSession
    incoming = updates.withColumn(BUCKET, bucket_of(list(bucket_by or keys), buckets))
    schema = T.StructType([*updates.schema.fields, T.StructField(BUCKET, T.IntegerType())])
    current = existing_table(spark, path, schema)
    writer_cols = [*updates.columns, BUCKET]
    if current is None:
        first = _by_bucket(latest_per_key(incoming, keys, order).select(*writer_cols), keys, buckets)
        first.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    else:
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if touched:
            stored = current.where(F.col(BUCKET).isin(touched)).select(*writer_cols)
            merged = latest_per_key(stored.unionByName(incoming.select(*writer_cols)), keys, order)
            # A dynamic overwrite replaces folders when all rows are written, so the merge can read from them until then.
            (_by_bucket(merged, keys, buckets).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(path))
    return read_upserted(spark, path, updates.schema)
