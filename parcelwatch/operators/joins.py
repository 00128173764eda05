"""Join helpers: key-set filters, null-key splitting and size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           right_cols: Sequence[str]) -> DataFrame:
    """Left join on a key that is often null on the left.

    Null keys match nothing, so those rows bypass the join instead of all
    hashing to one shuffle partition; the two parts are stacked again.
    """
    matched = left.where(F.col(left_key).isNotNull()).join(
        right.select(F.col(right_key).alias("_rk"), *right_cols),
        F.col(left_key) == F.col("_rk"), "left",
    ).drop("_rk")
    unmatched = left.where(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


def bounded_broadcast(df: DataFrame, row_bytes: Column, max_bytes: int) -> DataFrame:
    """Marks ``df`` for broadcast only after checking that its rows hold at most ``max_bytes`` in all.

    ``row_bytes`` is the size of a row. Beyond the bound the frame is returned unmarked and the
    planner falls back to a shuffled join. Use for dimension tables whose size is fixed in
    principle (census tracts) but still worth verifying.
    """
    total = df.agg(F.sum(row_bytes.cast("double"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
