"""Searches among vectors, each against a brute-force version over small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwatch.llm import exact_search, hard_negatives, vectors

ROWS = "vec_id long, embedding array<double>, label int, score string, rank string"


def made_up(kind: str) -> list[tuple]:
    """Rows with ties, copies, nulls and components that are no numbers; the clustered ones have lengths from 0 to 30."""
    r = np.random.default_rng(3)
    points = r.normal(0, 0.2, (400, 8))
    if kind == "clustered":
        points = r.normal(0, 3, (6, 8))[np.arange(400) % 6] * r.uniform(0, 3, (400, 1)) + r.normal(0, 0.01, (400, 8))
    points[50:80] = points[50]
    rows = [(i, [float(x) for x in p], int(i % 3), "x", "y") for i, p in enumerate(points)]
    rows[7] = (7, None, 1, "x", "y")
    rows[20] = (20, [1.0] * 7 + [None], 1, "x", None)
    rows[40] = (40, [math.nan] * 8, 1, None, "y")
    rows[60] = (60, [math.inf] + [0.0] * 7, 2, "x", "y")
    rows[100] = (100, [0.0] * 8, 0, "x", "y")
    rows[101] = (101, rows[101][1], None, "x", "y")
    return [*rows, rows[5], rows[5]]


def whole(rows: list[tuple]) -> dict[int, tuple[list[int], int | None]]:
    fine = (x for x in rows if x[1] is not None and all(c is not None and math.isfinite(c) for c in x[1]))
    return {x[0]: ([math.floor(256 * c) for c in x[1]], x[2]) for x in fine}


def by_score(vector: list[int], others: dict[int, list[int]]) -> list[tuple[int, int]]:
    return sorted(((sum(a * b for a, b in zip(vector, v)), i) for i, v in others.items()), key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("kind", ["even", "clustered"])
@pytest.mark.parametrize("batch", [16, 16_384])
def test_exact_search_equals_brute_force(spark, monkeypatch, kind, batch):
    monkeypatch.setattr(vectors, "BATCH_QUERIES", batch)
    monkeypatch.setattr(vectors, "PART_ROWS", 100)
    rows = made_up(kind)
    found = exact_search.nearest_by_inner_product(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    used = {i: v for i, (v, _) in whole(rows).items()}
    want = [(q, n + 1, i, s) for q in used if q % 10 == 0 for n, (s, i) in enumerate(by_score(used[q], {i: v for i, v in used.items() if i != q})[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_bounds_leave_rows_unscored(monkeypatch):
    rows = {i: v for i, (v, _) in whole(made_up("clustered")).items()}
    ids, table = np.array(list(rows)), np.array(list(rows.values()))
    distances = exact_search.pivot_distances(table, exact_search.choose_pivots(table))
    squares = exact_search.squared_lengths(table)
    scores = vectors.inner_products(table, table)
    assert (exact_search.highest_scores(squares, distances, squares, distances) >= scores).all()
    scored = []
    monkeypatch.setattr(exact_search, "inner_products", lambda a, b: scored.append(len(a) * len(b)) or vectors.inner_products(a, b))
    monkeypatch.setattr(exact_search, "ROWS", 16)
    monkeypatch.setattr(exact_search, "QUERIES", 4)
    longest = np.argsort(-squares)[:4]
    queries = {"vec_id": ids[longest], "vector": table[longest], "squares": squares[longest], "distances": distances[longest]}
    exact_search.search_rows(queries, vectors.BestMatches(4, 5), ids, table, distances)
    assert sum(scored) < 2 * len(ids)


@pytest.mark.parametrize("kind", ["even", "clustered"])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vectors, "BATCH_QUERIES", 16)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    rows = made_up(kind)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    used = {i: x for i, x in whole(rows).items() if x[1] is not None}
    want = []
    for a, (vector, label) in used.items():
        if a % 10 == 0:
            negatives = by_score(vector, {i: v for i, (v, other) in used.items() if other != label})
            for s, p in by_score(vector, {i: v for i, (v, same) in used.items() if same == label and i != a})[:5]:
                hard = [(t, i) for t, i in negatives if 30 * s <= 100 * t <= 90 * s][:10]
                want += [(a, p, n + 1, i, s, t) for n, (t, i) in enumerate(hard)]
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == sorted(want)


def test_coordinate_ranges_leave_few_candidates():
    rows = {i: v for i, (v, _) in whole(made_up("clustered")).items()}
    table = np.array(list(rows.values()))
    table = table[np.argsort(-hard_negatives.lengths_of(table))[:100]]
    ids = np.arange(len(table))
    bucket = hard_negatives.Bucket(ids, ids, table)
    scores = vectors.inner_products(table, table)
    reach = hard_negatives.lengths_of(table) * bucket.longest
    least = (np.where(ids % 2, 0.9, 1.1) * reach).astype(int)
    every, some = bucket.candidates(table, least)
    left = {int(i): set(range(len(ids))) for i in every} | {i: set(x.tolist()) for i, x in some.items()}
    assert len(some) > 10 and not set(left) & set(range(0, 100, 2))
    assert all(set(np.flatnonzero(scores[i] >= least[i]).tolist()) <= left.get(i, set()) for i in range(len(ids)))
    assert sum(map(len, left.values())) < 0.4 * len(ids) ** 2


def test_searches_of_empty_tables(spark):
    nothing = spark.createDataFrame([], ROWS)
    assert exact_search.nearest_by_inner_product(nothing, F.lit(True), 5).count() == 0
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0
