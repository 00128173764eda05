"""Exact Jaccard join of documents on word 5-grams, with prefix filtering.

Documents with the same set of 5-grams form one node. All 5-grams stand in one
order, rare ones first, and a node's prefix is the first fifth or so of its
own. Two sets with a similarity of ``THRESHOLD`` share at least one 5-gram of their
prefixes, so nodes that share none are never compared, and no link is lost.
A pair is dropped early when even all 5-grams beyond the prefix could not make it
similar enough. The pairs left are verified on their whole sets of 5-grams.

Pairs are never written out. The nodes that share a 5-gram are cut into tiles of about
``2 * TILE`` nodes and ``2 * TILE_SHINGLES`` 5-grams at most, so that long texts
don't make a tile larger; a task compares the nodes of a tile and returns a row per
node: how many documents it links to, and the least node of its class there.
5-grams that stand in the prefixes of exactly the same nodes count as one with a number, so a
tile holds little of each prefix however long a text or a passage that two texts share is.
Large groups of similar texts are thus spread over many tasks without losing
a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.llm.columns import original, set_aside
from parcelwatch.llm.components import components
from parcelwatch.llm.storage import stored
from parcelwatch.llm.words import word_hashes

SHINGLE = 5
THRESHOLD = 0.8
#: Documents, about, that show which 5-grams are common, and how many of these are told apart. They settle how fast
#: the join is, not what it finds: any order of the 5-grams gives the same links.
SAMPLE, COMMON = 2**14, 2**16
#: Nodes that a block holds on average.
TILE = 256
#: 5-grams that a block holds on average, of 8 bytes each.
TILE_SHINGLES = 2**20
TILE_KEY = ("key", "low", "high")
#: Bits of the map that shows which texts are read again; texts that share a bit with one of these are joined in vain.
MAP_BITS = 2**25

_ODD = np.random.default_rng(7).integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _ODD * np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the word 5-grams; a shorter text is one shingle, an empty one none."""
    n = len(hashes) - SHINGLE + 1
    if n < 1:
        return _mix((hashes * _PLACE[: len(hashes)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(hashes)))[: len(hashes)]
    return np.unique(_mix(sum(hashes[i : i + n] * _PLACE[i] for i in range(SHINGLE))))


def prefix(grams: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The first of ``grams`` in the order of all shingles, as many as a similar set must share one of.

    Shingles outside ``common`` (sorted) come first, as negative numbers in the order of
    their hashes, then the common ones by their ``ranks``.
    """
    order = (grams | np.uint64(2**63)).view(np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        order = np.where(common[at] == grams, ranks[at], order)
    return np.sort(order)[: len(grams) - ceil(THRESHOLD * len(grams) - 1e-9) + 1] if len(grams) else order


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a list column of longs, without copying."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy().view(np.uint64)
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), values)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def _sketches(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A name for each text's set of shingles, its prefix and its size; the name is null without a word."""
    by_hash = np.argsort(common)
    common, ranks = common[by_hash], by_hash.astype(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(x) for x in _lists(batch["hashes"])]
            # sums over a set don't depend on its order, so equal sets get equal names
            names = [np.array([_mix(x).sum(dtype=np.uint64), _mix(x * _ODD[0]).sum(dtype=np.uint64)]).tobytes() if len(x) else None for x in grams]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(names, pa.binary()), _longs([prefix(x, common, ranks).view(np.uint64) for x in grams]), pa.array([len(x) for x in grams], pa.int64())],
                ["doc_id", "text_hash", "node", "prefix", "size"],
            )

    return sketch


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([_longs([shingles(x) for x in _lists(batch["hashes"])]).values], ["shingle"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that several texts of a sample share, the rarest first."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() // SAMPLE + 1)) == 0)
    counts = sample.select(word_hashes("text").alias("hashes")).mapInArrow(_each_shingle, "shingle long").groupBy("shingle").count()
    top = counts.where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    return top["shingle"].to_numpy()[::-1].copy().view(np.uint64)


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared shingles reach the threshold."""
    return common >= THRESHOLD * (a + b - common) - 1e-9


def _starts(tiles: pa.Table) -> np.ndarray:
    """Where each tile starts."""
    ids = np.stack([tiles[x].to_numpy() for x in TILE_KEY])
    return np.concatenate([[0], np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1])


def _candidates(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one tile that may be similar; each pair counts only at the first shingle that its prefixes share."""
    key, low, high, block, size = (tiles[x].to_numpy() for x in ("key", "low", "high", "block", "size"))
    starts, rows = _starts(tiles), np.arange(len(key))
    later = np.repeat(np.append(starts[1:], len(key)), np.diff(np.append(starts, len(key)))) - rows - 1
    a = np.repeat(rows, later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    compared = (low[a] == high[a]) | (block[a] != block[b])
    a, b = a[compared], b[compared]

    keys, alike = ([x.view(np.int64) for x in _lists(tiles[c].combine_chunks())] for c in ("keys", "alike"))
    first = _shared([x[: np.searchsorted(x, k, "right")] for x, k in zip(keys, key)])[a, b] == 1
    a, b = a[first], b[first]
    if not len(a):
        return a, b
    # all shingles of the prefix that ends first have been looked for in the other set
    last, beyond = tiles["last"].to_numpy(), tiles["beyond"].to_numpy()
    most = _shared(keys, alike)[a, b] + beyond[np.where(last[a] <= last[b], a, b)]
    likely = _similar(np.minimum(most, np.minimum(size[a], size[b])), size[a], size[b])
    return a[likely], b[likely]


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole tiles of rows sorted by tile, however they are cut into batches; small tiles come together, up to about a block."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(rest)
        load = np.cumsum(1 / TILE + rest["size"].to_numpy() / TILE_SHINGLES)[starts].astype(np.int64)
        cuts = np.unique([0, *starts[1:][load[1:] != load[:-1]], starts[-1]]).tolist()
        yield from (rest.slice(i, j - i) for i, j in zip(cuts, cuts[1:]))
        rest = rest.slice(cuts[-1])
    if rest is not None:
        yield rest


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile that a pair is left for."""
    for tiles in _whole_tiles(batches):
        a, b = _candidates(tiles)
        if len(a):
            yield from tiles.take(pa.array(np.union1d(a, b))).combine_chunks().to_batches()


def _shared(sets: list[np.ndarray], counts: list[np.ndarray] | None = None) -> np.ndarray:
    """How many shingles each two sets have in common, summed over slices of the shingles' order.

    With ``counts`` a member of a set stands for so many shingles, the same number in each set.
    """
    flat = np.concatenate(sets)
    count = np.ones(len(flat), np.float32) if counts is None else np.concatenate(counts).astype(np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner, count = flat[order], owner[order], count[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    twice = np.bincount(column)[column] > 1
    column, owner, count = np.unique(column[twice], return_inverse=True)[1], owner[twice], count[twice]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(64, 2**22 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[owner[i:j], column[i:j] - start] = 1
        if counts is None:
            common += has @ has.T
        else:
            each = np.zeros(has.shape[1], np.float32)
            each[column[i:j] - start] = count[i:j]
            common += (has * each) @ has.T
    return common


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of a tile: the documents it links to there, and the least node that it is linked with, directly or through others."""
    for tiles in _whole_tiles(batches):
        a, b = _candidates(tiles)
        sets = [np.frombuffer(x, np.uint64) for x in tiles["shingles"].to_pylist()]
        sizes = tiles["size"].to_numpy()
        linked = _similar(_shared(sets)[a, b], sizes[a], sizes[b])
        a, b = a[linked], b[linked]
        if not len(a):
            continue
        copies, names = tiles["copies"].to_numpy(), tiles["node"].to_pylist()
        links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
        rank = np.argsort(np.argsort(np.array(names, object)))
        least = rank.copy()
        while (differ := least[a] != least[b]).any():
            lower = np.minimum(least[a], least[b])[differ]
            np.minimum.at(least, a[differ], lower)
            np.minimum.at(least, b[differ], lower)
        by_rank = np.argsort(rank)
        rows = np.union1d(a, b)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in rows], pa.binary()), pa.array([names[by_rank[least[i]]] for i in rows], pa.binary()), pa.array(links[rows].astype(np.int64))],
            ["node", "least", "links"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["node"], _binary([shingles(x) for x in _lists(batch["hashes"])])], ["node", "shingles"])


def _by_tile(frame: DataFrame) -> DataFrame:
    return frame.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def _tiles(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """A row for each node and tile that it takes part in, over all shingles that two prefixes or more hold.

    The nodes of a shingle are dealt into blocks. Tile (i, j) compares block i with block j.
    Of shingles with the same nodes only the first is kept, with their number. ``keys`` has
    those that a node's prefix holds, and ``alike`` these numbers.
    """
    keys = prefixes.select(F.xxhash64("node").alias("id"), "size", F.explode("prefix").alias("key"))
    group = Window.partitionBy("key")
    counted = keys.select("id", "key", F.count(F.lit(1)).over(group).alias("n"), F.sum("size").over(group).alias("grams"), F.bit_xor("id").over(group).alias("members"))
    shared = stored(counted.where("n > 1"))
    firsts = shared.groupBy("n", "members").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("rows")).select("key", F.expr("rows div n").alias("number"))
    own = Window.partitionBy("id").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = shared.join(firsts, "key").select("id", "key", "n", "grams", F.collect_list("key").over(own).alias("keys"), F.collect_list("number").over(own).alias("alike"))
    placed = placed.join(nodes.drop("member").withColumn("id", F.xxhash64("node")), "id")
    placed = placed.withColumn("blocks", F.greatest(F.ceil(F.col("n") / TILE), F.least("n", F.ceil(F.col("grams") / TILE_SHINGLES))))
    placed = placed.withColumn("block", F.pmod("id", "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return placed.select(
        "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "size", "beyond", "last", "keys", "alike"
    )


def _perhaps_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``text_hash`` is not in ``wanted``, found without moving any text."""
    slot = F.pmod("text_hash", F.lit(MAP_BITS))
    maps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_map"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(maps), "_bucket")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_map")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``THRESHOLD`` or more on word 5-grams.

    Takes doc_id and text of ``docs`` and returns a row for each of its rows:
    doc_id, ``text_hash`` (xxhash64 of the text), ``class_id`` (least doc_id that it is
    linked with, directly or through others), ``n_links`` (other rows at least that
    similar, copies included) and ``first`` (true for the rows that represent their
    class). Texts of fewer than five words match only texts of the same words;
    null texts and texts without a word match nothing and form their own class.

    The comparisons for n different texts that all resemble each other grow with
    n squared; they are spread over tiles, and only one row per text and tile leaves a task.
    """
    hashed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
    sketches = stored(
        hashed.select("doc_id", "text_hash", word_hashes("text").alias("hashes")).mapInArrow(
            _sketches(common_shingles(docs)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, node binary, prefix array<long>, size long"
        )
    )
    texts_with_words = sketches.where("node IS NOT NULL")
    nodes = stored(
        texts_with_words.select("*", F.element_at("prefix", -1).alias("last"), (F.col("size") - F.size("prefix")).alias("beyond")).groupBy("node").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("member"), *(F.first(c).alias(c) for c in ("size", "beyond", "last"))
        )
    )
    prefixes = texts_with_words.groupBy("node").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    tiles = _tiles(prefixes, nodes)
    likely = stored(_by_tile(tiles).mapInArrow(_prune, tiles.schema))

    wanted = stored(likely.select("node").distinct().join(nodes.select("node", "member"), "node"))
    texts = _perhaps_among(hashed, wanted.select("member.text_hash")).select(F.struct("doc_id", "text_hash").alias("member"), "text")
    texts = texts.join(wanted, "member").dropDuplicates(["member"])
    sets = texts.select("node", word_hashes("text").alias("hashes")).mapInArrow(_shingle_sets, "node binary, shingles binary")
    links = stored(_by_tile(likely.join(sets, "node")).mapInArrow(_verify, "node binary, least binary, links long"))

    roots = components(links.select("node", "least"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.select("node", "copies", "member").join(linked, "node", "left").join(roots, "node", "left")
    groups = groups.where("copies > 1 OR root IS NOT NULL").withColumn("root", F.coalesce("root", "node"))
    leaders = groups.groupBy("root").agg(F.min("member").alias("leader"))
    groups = groups.join(leaders, "root").select("node", "leader", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("doc_id", "text_hash", "node").join(groups, "node", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce(F.struct("doc_id", "text_hash") == F.col("leader"), F.lit(True)).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that of the least doc_id."""
    # one key for the join and for repeated rows, so that the texts move only once
    kept = near_duplicate_classes(docs).where("first").select(F.struct("doc_id", "text_hash").alias("_key")).distinct()
    key = F.struct("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"))
    return set_aside(docs, "doc_id", "text").withColumn("_key", key).join(kept, "_key", "leftsemi").dropDuplicates(["_key"]).select(*original(docs, "doc_id", "text"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "n_links")
