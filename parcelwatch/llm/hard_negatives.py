"""Hard negatives: rows of another label that score close to an anchor's positives, but not too close.

Rows stand in buckets of similar length, each with sorted lists of the values that the unit
vectors have in every coordinate. The least score that still matters to an anchor gives
the least angle to a bucket's rows, and so a range of feasible values for each of the anchor's
largest coordinates. Where such a range leaves out much of its list, only the rows that lie in the ranges of
all these coordinates are scored; buckets that are too short as a whole are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored
from parcelwatch.llm.vectors import NO_SCORE, PART_ROWS, BestMatches, inner_products, matrix, query_batches, ranked, whole_vectors

#: Coordinates of an anchor whose ranges are looked at, and the share of a bucket below which a range is used.
FOCUS, NARROW = 4, 0.25
#: Anchors that are compared at a time.
ANCHORS = 64


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


class Bucket:
    """Rows of similar length with a sorted list of unit-vector values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = lengths_of(vectors)
        self.longest = lengths.max()
        self.units = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.lists = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Rows that can reach the score ``least`` for each row of ``anchor``.

        Returns the anchors that need the whole bucket and, for others, the rows left; anchors in neither need none.
        """
        lengths = np.maximum(lengths_of(anchor), 1)
        needed = np.where(least > 0, least / (lengths * max(self.longest, 1)), -1)
        units = anchor / lengths[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        values = np.take_along_axis(units, focus, axis=1)
        # two unit vectors at an angle b can't differ by more than b in their angles to an axis
        angle, turn = np.arccos(np.clip(values, -1, 1)), np.arccos(np.clip(needed, -1, 1))[:, None]
        low, high = np.cos(np.minimum(angle + turn, np.pi)) - 1e-7, np.cos(np.maximum(angle - turn, 0)) + 1e-7
        first, last = np.zeros(focus.shape, int), np.full(focus.shape, len(self.ids))
        for coordinate in np.unique(focus[needed > 0]):
            at = (focus == coordinate) & (needed > 0)[:, None]
            first[at] = np.searchsorted(self.lists[:, coordinate], low[at])
            last[at] = np.searchsorted(self.lists[:, coordinate], high[at], side="right")
        sizes = last - first
        reachable = needed <= 1 + 1e-7
        narrow = reachable & (sizes.min(axis=1) < NARROW * len(self.ids))
        some = {}
        for i in np.flatnonzero(narrow):
            shortest = sizes[i].argmin()
            rows = self.order[first[i, shortest] : last[i, shortest], focus[i, shortest]]
            inside = self.units[rows[:, None], focus[i]]
            some[int(i)] = rows[((inside >= low[i]) & (inside <= high[i])).all(axis=1)]
        return np.flatnonzero(reachable & ~narrow), some


def search_bucket(anchors: dict[str, np.ndarray], best: BestMatches, bucket: Bucket, same_label: bool) -> None:
    """Add the bucket's best rows in each window of scores to ``best``.

    ``low`` and ``high`` of ``anchors`` hold the windows, some for each anchor; window j of anchor i is query i * windows + j.
    """
    windows = anchors["low"].shape[1]
    for start in range(0, len(anchors["vec_id"]), ANCHORS):
        some = np.arange(start, min(start + ANCHORS, len(anchors["vec_id"])))
        least = np.maximum(best.least.reshape(-1, windows)[some], anchors["low"][some])
        least = np.where(anchors["low"][some] <= anchors["high"][some], least, np.iinfo(np.int64).max).min(axis=1)
        whole, parts = bucket.candidates(anchors["vector"][some], least)
        for chosen, rows in [(some[whole], slice(None)), *((some[[i]], rows) for i, rows in parts.items())]:
            scores = inner_products(anchors["vector"][chosen], bucket.vectors[rows])
            counts = (anchors["label"][chosen, None] == bucket.labels[rows]) == same_label
            counts &= anchors["vec_id"][chosen, None] != bucket.ids[rows]
            for j in range(windows):
                low, high = anchors["low"][chosen, j, None], anchors["high"][chosen, j, None]
                best.add(chosen * windows + j, bucket.ids[rows], np.where(counts & (scores >= low) & (scores <= high), scores, NO_SCORE))


def _search(anchors: dict[str, np.ndarray], k: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: anchor_id, number of the window, vec_id and score of the ``k`` best of its rows in each window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = anchors["low"].shape[1]
        best = BestMatches(len(anchors["vec_id"]) * windows, k)
        for batch in batches:
            if batch.num_rows:
                search_bucket(anchors, best, Bucket(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])), same_label)
        query, ids, scores = best.matches()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors["vec_id"][query // windows], query % windows, ids, scores)], ["anchor_id", "slot", "vec_id", "score"])

    return search


FOUND = "anchor_id long, slot long, vec_id long, score long"


def _windows(anchors: dict[str, np.ndarray], positives: pa.Table, n: int, low: int, high: int) -> dict[str, np.ndarray]:
    """``anchors`` with a window from ``low`` to ``high`` percent of each positive's score; empty where there is none."""
    order = np.argsort(anchors["vec_id"])
    at = order[np.searchsorted(anchors["vec_id"], positives["anchor_id"].to_numpy(), sorter=order)], positives["rank"].to_numpy() - 1
    least, most = np.ones((len(order), n), np.int64), np.zeros((len(order), n), np.int64)
    scores = positives["score"].to_numpy()
    least[at], most[at] = -(-low * scores // 100), high * scores // 100
    return anchors | {"low": least, "high": most}


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive the ``negatives`` rows of highest score within ``low`` to ``high`` percent of the positive's.

    Takes vec_id, embedding and label of ``rows``; those that meet the condition ``anchors`` are the anchors. An
    anchor's positives are the ``positives`` other rows of its label that score highest, negatives have another
    label. A score is the inner product of the vectors as whole numbers of 1/256; ties go to the smaller vec_id.
    Rows with a null label or vector, or a null or non-finite component, take no part; of several rows with one
    vec_id one does. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows.where("label IS NOT NULL").withColumn("label", F.col("label").cast("long")), "label")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = max(1, ceil(vectors.count() / PART_ROWS))
    buckets = stored(vectors.withColumn("length", length).repartitionByRange(parts, "length", "vec_id").sortWithinPartitions("length").drop("length"))
    close, hard = [spark.createDataFrame([], f"{FOUND}, rank int")], [spark.createDataFrame([], FOUND)]
    for batch in query_batches(buckets.where(anchors)):
        chosen = {x: batch[x].to_numpy() for x in ("vec_id", "label")} | {"vector": matrix(batch["vector"].combine_chunks())}
        every_score = {"low": np.full((len(batch), 1), NO_SCORE + 1), "high": np.full((len(batch), 1), np.iinfo(np.int64).max)}
        found = buckets.mapInArrow(_search(chosen | every_score, positives, True), FOUND)
        close.append(stored(ranked(found, positives, ["anchor_id"], "score", "vec_id")))
        windows = _windows(chosen, close[-1].select("anchor_id", "rank", "score").toArrow(), positives, low, high)
        hard.append(stored(buckets.mapInArrow(_search(windows, negatives, False), FOUND)))
    best = ranked(reduce(DataFrame.union, hard), negatives, ["anchor_id", "slot"], "score", "vec_id")
    pairs = reduce(DataFrame.union, close).select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
