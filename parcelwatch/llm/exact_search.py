"""Exact search for the highest inner products, with a table of distances to pivots.

The distances of all rows to some pivots are worked out once. By the triangle
inequality, the largest difference between a query's and a row's distance to any
pivot is a lower bound of their own distance, which limits their inner product
from above. Rows are scored in the order of that limit until no row left can
be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored
from parcelwatch.llm.vectors import BestMatches, inner_products, matrix, query_batches, ranked, whole_vectors

#: Pivots, and the rows that they are chosen from.
PIVOTS, PIVOT_SAMPLE = 32, 2_000
#: Queries and rows that are compared at a time.
QUERIES, ROWS = 64, 1_024


def choose_pivots(vectors: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Rows of ``vectors`` that lie far apart: each is the one farthest from those before it."""
    chosen, near = [], np.full(len(vectors), np.inf)
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((vectors - vectors[chosen[-1]]).astype(float) ** 2).sum(axis=1))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot."""
    columns = [np.sqrt(((vectors - p).astype(float) ** 2).sum(axis=1)) for p in pivots]
    return np.stack(columns, axis=1).astype(np.float32) if columns else np.zeros((len(vectors), 0), np.float32)


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(float) ** 2).sum(axis=1).astype(np.float32)


def highest_scores(squares: np.ndarray, distances: np.ndarray, row_squares: np.ndarray, row_distances: np.ndarray) -> np.ndarray:
    """An upper bound of the inner product of each query (first two arguments: squared lengths, distances to pivots) and row.

    It is widened by more than the rounding of its single-precision steps.
    """
    apart = np.zeros((len(squares), len(row_squares)), np.float32)
    for q, x in zip(distances.T, row_distances.T):
        np.maximum(apart, np.abs(q[:, None] - x), out=apart)
    reach = max(distances.max(initial=0), row_distances.max(initial=0))
    apart = np.maximum(apart - np.float32(reach * 2.0**-20), 0)
    return ((squares[:, None] + row_squares) * np.float32(1 + 2.0**-18) - apart**2) / 2 + np.float32(1)


def search_rows(queries: dict[str, np.ndarray], best: BestMatches, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
    """Add the rows that are among the best so far to ``best``, scoring no more rows than the bounds ask for."""
    squares = squared_lengths(vectors)
    for start in range(0, len(queries["vec_id"]), QUERIES):
        some = np.arange(start, min(start + QUERIES, len(queries["vec_id"])))
        bounds = highest_scores(queries["squares"][some], queries["distances"][some], squares, distances)
        highest = bounds.max(axis=0)
        order = np.argsort(-highest)
        for at in range(0, len(order), ROWS):
            if highest[order[at]] < best.least[some].min():
                break
            rows = order[at : at + ROWS]
            hopeful = some[bounds[:, rows].max(axis=1) >= best.least[some]]
            if len(hopeful):
                scores = inner_products(queries["vector"][hopeful], vectors[rows])
                scores[queries["vec_id"][hopeful, None] == ids[rows]] = np.iinfo(np.int64).min
                best.add(hopeful, ids[rows], scores)


def _add_distances(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_distances(matrix(batch["vector"]), pivots)
            lists = pa.FixedSizeListArray.from_arrays(found.ravel(), max(1, found.shape[1])).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists], ["vec_id", "vector", "distances"])

    return add


def _search(table: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    vectors, distances = (matrix(table[x].combine_chunks(), kind) for x, kind in (("vector", np.int64), ("distances", np.float32)))
    # queries near the same pivot stand together, as bounds hold for some queries at a time
    order = np.argsort(distances.argmin(axis=1), kind="stable")
    queries = {"vec_id": table["vec_id"].to_numpy()[order], "vector": vectors[order].astype(np.int32), "distances": distances[order]}
    queries["squares"] = squared_lengths(vectors[order])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(queries["vec_id"]), k)
        for batch in batches:
            if batch.num_rows:
                search_rows(queries, best, batch["vec_id"].to_numpy(), matrix(batch["vector"]), matrix(batch["distances"], np.float32))
        query, ids, scores = best.matches()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries["vec_id"][query], ids, scores)], ["query_id", "vec_id", "score"])

    return search


def nearest_by_inner_product(rows: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` other rows of highest score for each row that meets the condition ``queries``: query_id, rank, vec_id, score.

    Takes vec_id and embedding of ``rows``. A score is the inner product of the vectors as whole
    numbers of 1/256. Ties go to the smaller vec_id. Vectors that are null, or hold a null or
    non-finite component, take no part; of several rows with one vec_id one does.
    """
    vectors = whole_vectors(rows)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    empty = rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    found = [empty]
    if len(sample) and len(sample[0]):
        table = stored(vectors.mapInArrow(_add_distances(choose_pivots(matrix(sample))), "vec_id long, vector array<int>, distances array<float>"))
        found += [stored(table.mapInArrow(_search(batch, k), empty.schema)) for batch in query_batches(table.where(queries))]
    best = ranked(reduce(DataFrame.union, found), k, ["query_id"], "score", "vec_id")
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of highest score for every fiftieth one."""
    return nearest_by_inner_product(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
