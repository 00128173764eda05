"""Grouping operators: conditional-count pivots, ordered string joins, latest rows.

Every operator here is one ``groupBy().agg()``, so Spark plans a partial
aggregation before the shuffle and a hot key (one property holding a large
share of all rows) is reduced on the map side instead of in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.functions.columns import col, count_where
from parcelwatch.session import materialize


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a value in every grouping key; grouping never forms a null group."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def pivot_counts(df: DataFrame, keys: Sequence[str], columns: Mapping[str, Column],
                 extra: Iterable[Column] = ()) -> DataFrame:
    """One row per key combination with one count column per named condition.

    The category list is fixed by the caller, so the schema never depends on
    the data, empty cells are 0 rather than null, and the whole pivot is a
    single aggregation (one exchange), unlike ``pivot().count()``.
    """
    aggs = [count_where(cond).alias(name) for name, cond in columns.items()]
    return df.groupBy(*keys).agg(*aggs, *extra)


def pivot_value_counts(df: DataFrame, keys: Sequence[str], column: str, values: Mapping[str, str],
                       extra: Iterable[Column] = ()) -> DataFrame:
    """``pivot_counts`` for equality with listed values: {output name: value}."""
    return pivot_counts(df, keys, {name: F.col(column) == F.lit(v) for name, v in values.items()}, extra)


def pivot_pair_counts(df: DataFrame, keys: Sequence[str], first: str, second: str,
                      pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Counts per listed pair of values of two columns, e.g. license type and status."""
    conds = {name: (F.col(first) == F.lit(a)) & (F.col(second) == F.lit(b)) for name, (a, b) in pairs.items()}
    return pivot_counts(df, keys, conds)


def ordered_concat(value: Column | str, order: Column | str, sep: str = ", ") -> Column:
    """Aggregate: the group's values joined by ``sep`` in ascending ``order``.

    Repeats are kept. Collecting (order, value) pairs is a partial aggregate,
    and the sort happens once per group after the shuffle.
    """
    pairs = F.sort_array(F.collect_list(F.struct(col(order).alias("o"), col(value).alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p.getField("v")), sep)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row that is greatest by the ``order`` columns.

    Written as ``max_by`` over a struct so it plans as a partial aggregation:
    each map task keeps only its local winner per key before the shuffle, so
    a key with millions of versions does not pile up in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others]).select(*df.columns)


def fill_zero(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Replaces nulls with 0 in numeric columns and '0' in text columns, except ``exclude``."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        name = f.name
        c = F.col(name)
        if name in skip:
            out.append(c)
        elif f.dataType.typeName() in ("long", "integer", "short", "byte"):
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(name))
        elif f.dataType.typeName() in ("double", "float"):
            out.append(F.coalesce(c, F.lit(0.0).cast(f.dataType)).alias(name))
        elif f.dataType.typeName() == "string":
            out.append(F.coalesce(c, F.lit("0")).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Values are first counted per (group, value), a partial aggregation. The
    counted values are then range-partitioned on (group, value), so a group
    holding a large share of all rows is spread over many tasks in sorted
    slices, which are stored, as a second computation could cut them elsewhere;
    each slice computes its local running count, and a small table
    of slice sizes per group (at most groups + partitions rows) gives every
    slice its offset. No task ever holds a whole group. Null values are
    ignored; groups with none are absent; null keys form their own group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(n, *keys, value).withColumn("_part", F.spark_partition_id()))
    in_slice = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    numbered = ranged.withColumn("_local", F.sum("_n").over(in_slice))
    slices = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"),
    )
    cond = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    placed = numbered.join(offsets, cond).withColumn("_upto", F.col("_offset") + F.col("_local"))
    # 1-based positions of the two middle values; equal for an odd count.
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    first = F.col("_upto") - F.col("_n") + 1
    covers_lo = (first <= lo) & (F.col("_upto") >= lo)
    covers_hi = (first <= hi) & (F.col("_upto") >= hi)
    picked = placed.where(covers_lo | covers_hi).groupBy(*keys).agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_lo"), F.max(F.when(covers_hi, F.col(value))).alias("_hi"))
    return picked.select(*keys, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out))


def discover_labels(df: DataFrame, column: str, max_labels: int) -> list[str]:
    """The distinct non-null values of a category column, sorted, for building pivot columns.

    Only a bounded list ever reaches the driver: more than ``max_labels``
    distinct values is an error rather than an unbounded collect.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct().limit(max_labels + 1).collect()
    if len(values) > max_labels:
        raise ValueError(f"{column} has more than {max_labels} distinct values")
    return sorted(r[0] for r in values)
