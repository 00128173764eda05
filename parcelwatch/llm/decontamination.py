"""Documents that contain benchmark items, found with spaced seeds.

A spaced seed reads a fixed choice of positions in a window of words and ignores
the rest, so a substituted word breaks only the seeds that read it. Seeds of the
benchmark and of the documents are joined on their hash. Each hit puts an item
beside a stretch of a document, and the words of both are compared there one by one.

Most words of a corpus hit nothing. A bit map of fixed size, made from the
benchmark's seeds, passes the documents that may hit something; it only saves
work, and a larger benchmark fills it without changing a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.columns import original, set_aside
from parcelwatch.llm.storage import stored
from parcelwatch.llm.words import word_hashes

#: Positions that each seed reads. Any two substitutions in a row of 15 words leave a seed whole.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 6, 7, 8), (0, 2, 3, 5, 8, 9))
#: An overlap scores 1 for each equal word and -1 for each different one, and has to reach this score ...
MIN_SCORE = 12
#: ... or this share of the item's words, if that is less.
MIN_SHARE = 0.6
#: Bits of the map: 16 MB.
MAP_BITS = 2**27
PAGE_BITS = 2**15

_FACTORS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seed_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every seed in a sequence of word hashes."""
    starts, hashes = [], []
    for number, seed in enumerate(SEEDS):
        n = len(words) - seed[-1]
        if n > 0:
            total = sum(words[i : i + n] * _FACTORS[k] for k, i in enumerate(seed)) + np.uint64(number)
            total = (total ^ (total >> np.uint64(32))) * _FACTORS[15]
            starts.append(np.arange(n, dtype=np.int32))
            hashes.append(total ^ (total >> np.uint64(29)))
    return np.concatenate([np.empty(0, np.int32), *starts]), np.concatenate([np.empty(0, np.uint64), *hashes])


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the bit map for each hash."""
    return (hashes % np.uint64(MAP_BITS)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(MAP_BITS)).astype(np.int64)


def _seeded(bit_map=None):
    """Adds the seeds' starts and hashes to rows with ``hashes``; with a map, only those on it, and only rows that have some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None if bit_map is None else bit_map.value
        for batch in batches:
            ends, values = batch["hashes"].offsets.to_numpy(), batch["hashes"].values.to_numpy().view(np.uint64)
            rows, starts, hashes = [], [], []
            for row, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                start, seeds = seed_hashes(values[a:b])
                if held is not None:
                    for place in (0, 1):
                        at = _bits(seeds)[place]
                        on = (held[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                        start, seeds = start[on], seeds[on]
                if len(seeds) or held is None:
                    rows.append(row)
                    starts.append(start)
                    hashes.append(seeds.view(np.int64))
            if rows:
                offsets = np.cumsum([0, *map(len, starts)]).astype(np.int32)
                kept = batch.take(pa.array(rows))
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (starts, hashes)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *lists], [*kept.schema.names, "starts", "seeds"])

    return run


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """The map of all seeds, made page by page on the executors; at most ``MAP_BITS`` bits reach the driver."""
    places = seeds.select(F.explode(F.array(F.pmod(F.col("seed"), F.lit(MAP_BITS)), F.pmod(F.shiftrightunsigned("seed", 32), F.lit(MAP_BITS)))).alias("bit"))
    pages = places.groupBy(F.floor(F.col("bit") / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(F.col("bit") % PAGE_BITS).alias("bits"))
    held = np.zeros(MAP_BITS // 8, np.uint8)
    for row in pages.toLocalIterator():
        held[row["page"] * PAGE_BITS // 8 :][: PAGE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return held


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents with benchmark items: doc_id, text_hash, item_id, first_word and score.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are compared
    without case and punctuation. ``first_word`` is the document's word beside the
    item's first word, negative if the item starts before the text does. Of
    several overlaps with one item the best is returned. Null and empty texts
    overlap nothing, nor does an item of fewer than six words.
    """
    spark = docs.sparkSession
    id_type = {name: frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))}
    items = benchmark.select("item_id", word_hashes("text").alias("hashes")).where("size(hashes) > 0").distinct()
    items = stored(items.mapInArrow(_seeded(), f"item_id {id_type['item_id']}, hashes array<long>, starts array<int>, seeds array<long>"))
    seeds = items.select(F.xxhash64("item_id", "hashes").alias("item"), F.explode(F.arrays_zip("starts", "seeds")).alias("x")).select("item", F.col("x.starts").alias("item_start"), F.col("x.seeds").alias("seed"))

    bit_map = spark.sparkContext.broadcast(_bit_map(seeds))
    hashed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), word_hashes("text").alias("hashes"))
    found = stored(hashed.mapInArrow(_seeded(bit_map), f"doc_id {id_type['doc_id']}, text_hash long, hashes array<long>, starts array<int>, seeds array<long>"))

    key = ["doc_id", "text_hash"]
    hits = found.select(*key, F.explode(F.arrays_zip("starts", "seeds")).alias("x")).select(*key, F.col("x.starts").alias("start"), F.col("x.seeds").alias("seed"))
    beside = hits.join(seeds, "seed").select(*key, "item", (F.col("start") - F.col("item_start")).alias("first_word")).distinct()

    item_words = items.select(F.xxhash64("item_id", "hashes").alias("item"), "item_id", F.col("hashes").alias("item_words"))
    texts = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "hashes").dropDuplicates(["_doc_id", "_text_hash"])
    # the texts come last: only the stretch beside an item goes on from here, never a copy of the whole text for each hit
    beside = beside.join(item_words, "item").join(texts, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
    skipped = F.greatest(-F.col("first_word"), F.lit(0))
    inside = F.slice("hashes", F.greatest("first_word", F.lit(0)) + 1, F.size("item_words") - skipped)
    equal = F.zip_with(inside, F.slice("item_words", skipped + 1, F.size("item_words")), lambda a, b: a.eqNullSafe(b))
    # the best stretch: a running sum that never falls below 0
    score = F.aggregate(
        equal,
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda s, same: F.struct(
            F.greatest(s["now"] + F.when(same, 1).otherwise(-1), F.lit(0)).alias("now"), F.greatest(s["best"], s["now"] + F.when(same, 1).otherwise(-1)).alias("best")
        ),
        lambda s: s["best"],
    )
    scored = beside.select(*key, "item_id", "first_word", score.alias("score"), F.size("item_words").alias("n"))
    enough = scored.where(F.col("score") >= F.least(F.lit(MIN_SCORE), MIN_SHARE * F.col("n")))
    return enough.groupBy(*key, "item_id").agg(F.max_by("first_word", "score").alias("first_word"), F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that overlap a benchmark item."""
    leaks = overlaps(docs, benchmark).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_leak_hash")).distinct()
    hashed = set_aside(docs, "doc_id", "text").withColumn("_text_hash", F.coalesce(F.xxhash64("text"), F.lit(0)))
    same = hashed["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.col("_text_hash") == F.col("_leak_hash"))
    return hashed.join(leaks, same, "leftanti").select(*original(docs, "doc_id", "text"))


def benchmark_overlaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return overlaps(docs, benchmark).drop("text_hash")
