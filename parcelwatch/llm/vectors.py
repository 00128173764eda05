"""What searches among vectors share: whole-number vectors, exact inner products and the best matches of many queries.

A search takes its queries in batches of bounded size. Each batch is sent to all tasks, which
read every row in blocks, so rows are never paired up in a table and never shuffled for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored

#: Components become whole numbers of 1/SCALE, held within +-LARGEST (about a million) so that scores fit a long.
SCALE, LARGEST = 256, 2**28
#: Queries that a batch holds, about, and rows of a part of a vector table.
BATCH_QUERIES, PART_ROWS = 16_384, 8_192
#: The score of a pair that doesn't count.
NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """vec_id, ``others`` and ``vector``, the embedding's components as floor(SCALE * x), stored in parts of similar size.

    Rows without vec_id or embedding, or with a null or non-finite component, are left out. Of several
    rows with one vec_id the greatest by ``others`` and vector stays. Shorter vectors are filled up with zeros.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    used = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine)
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * SCALE))).cast("int"))
    n, width = used.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    padded = F.concat(scaled, F.array_repeat(F.lit(0), F.lit(width or 0) - F.size("embedding")))
    parts = used.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(*others, padded.alias("vector")).alias("row")).repartition(max(1, ceil(n / PART_ROWS)), "vec_id")
    return stored(parts.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def query_batches(queries: DataFrame) -> Iterator[pa.Table]:
    """``queries`` in batches of about ``BATCH_QUERIES`` rows, none of them empty."""
    n = max(1, ceil(queries.count() / BATCH_QUERIES))
    batches = (queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) == i).toArrow().combine_chunks() for i in range(n))
    return (x for x in batches if x.num_rows)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices, by the fastest type that holds them."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class BestMatches:
    """The ``k`` best matches of each of ``n`` queries so far: higher scores first, ties to smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), NO_SCORE)
        self.ids = np.full((n, k), _NO_ID)

    @property
    def least(self) -> np.ndarray:
        """The score that a match must reach to be taken in."""
        return self.scores[:, -1]

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``, a row for each of ``queries`` and a column for each of ``ids``."""
        k = self.scores.shape[1]
        least = np.maximum(self.least[queries], NO_SCORE + 1)
        better = scores >= least[:, None]
        crowded = np.flatnonzero(np.count_nonzero(better, axis=1) > k)
        if len(crowded):
            better[crowded] &= scores[crowded] >= np.partition(scores[crowded], -k, axis=1)[:, -k, None]
        row, column = np.nonzero(better)
        if not len(row):
            return
        changed = np.unique(row)
        rows = np.concatenate([np.repeat(changed, k), row])
        found = np.concatenate([self.scores[queries[changed]].ravel(), scores[row, column]])
        names = np.concatenate([self.ids[queries[changed]].ravel(), ids[column]])
        order = np.lexsort((names, ~found, rows))
        starts = np.searchsorted(rows[order], changed)
        kept = order[starts[:, None] + np.arange(k)]
        self.scores[queries[changed]], self.ids[queries[changed]] = found[kept], names[kept]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of every match."""
        query, place = np.nonzero(self.ids != _NO_ID)
        return query, self.ids[query, place], self.scores[query, place]


def ranked(matches: DataFrame, k: int, query: list[str], score: str, other: str) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``, from the best rows that each task found."""
    order: list[Column] = [F.col(score).desc(), F.col(other).asc()]
    return matches.withColumn("rank", F.row_number().over(Window.partitionBy(*query).orderBy(*order))).where(F.col("rank") <= k)
