"""Drawing documents that resemble a target: importance weights from hashed word counts.

Each word is hashed to a bucket by its CRC-32. How much commoner a bucket is in the target
texts than in the corpus is its gain, and a document weighs as much as its words gain on average. Random
Gumbel terms, fixed by seed and doc_id, turn the weights into a draw without replacement.

The texts' bytes are handled as whole columns: words are found by marking bytes, and the CRCs of all distinct
words of one length are worked out side by side, one byte position at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored
from parcelwatch.operators.ranking import global_rank

BUCKETS = 10_000
#: Share of the eligible documents that is drawn, and the words that make a document eligible.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024
#: Bytes of text that are handled at a time.
PIECE = 2**21

#: Each byte in lower case (A to Z only), and which of these bytes belong to a word: digits, a to z and all beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    """The change that each last byte makes to a CRC-32 (polynomial 0xEDB88320, bits reversed)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_all(words: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of every word: words of one length form a matrix of bytes, whose columns update all their CRCs."""
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    lengths = np.diff(starts)
    result = np.zeros(len(words), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(group):
            continue
        n = int(lengths[group[0]])
        # long words need few rows at a time
        for some in np.array_split(group, min(len(group), -(-len(group) * n // PIECE) + 1)):
            letters = text[starts[some, None] + np.arange(n)]
            crc = np.full(len(some), 0xFFFFFFFF, np.uint32)
            for column in letters.T:
                crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
            result[some] = ~crc
    return result


def _pieces(text: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE`` bytes that end outside of words; longer only where a word is."""
    start = 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        while end < len(text) and word[end - 1]:
            gap = np.flatnonzero(~word[end : end + PIECE])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + PIECE, len(text))
        yield start, end
        start = end


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of all ``texts`` (null: no words), in order, and the number of words of each text."""
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    word = _IN_WORD[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[ends] = True
    found, starts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for low, high in _pieces(text, word):
        inside = word[low:high]
        before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
        first = np.flatnonzero(inside & (~before | edge[low:high]))
        last = np.flatnonzero(inside & (~after | edge[low + 1 : high + 1]))
        offsets = np.concatenate([[0], np.cumsum(last - first + 1)]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text[low:high][inside])]).dictionary_encode()
        found.append((crc32_of_all(words.dictionary) % BUCKETS).astype(np.int32)[words.indices.to_numpy()])
        starts.append(first + low)
    return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(starts), ends))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, counts = word_buckets(batch["text"])
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), buckets)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "buckets"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How often each bucket stands in the lists ``buckets``; ``BUCKETS`` numbers, whatever the size of the table."""
    counts = hashed.select("buckets").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, one added to each count, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigh(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["buckets"].offsets.to_numpy()
            upto = np.concatenate([[0], np.cumsum(gain[batch["buckets"].flatten().to_numpy()])])
            n = np.diff(ends).astype(np.int64)
            weight = np.diff(upto[ends - ends[0]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(weight)], ["doc_id", "n_features", "weight"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``LEAST_WORDS`` words or more, those like ``target`` more often.

    Takes doc_id and text of ``docs`` and text of ``target``. Returns a row for each of ``docs``: doc_id,
    ``n_features`` (words), ``weight``, ``score`` and ``rank``, from 1 for the highest score and null if not
    drawn; ties go to the smaller doc_id. Null and empty texts have no words and weigh 0, and a null doc_id is drawn like an
    empty one. Repeated rows are drawn each on its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = stored(docs.select("doc_id", "text").mapInArrow(_hash_words, f"doc_id {kind}, buckets array<int>"))
    wanted = target.select(F.lit(0).alias("doc_id"), "text").mapInArrow(_hash_words, "doc_id int, buckets array<int>")
    weighed = hashed.mapInArrow(_weigh(gains(bucket_counts(hashed), bucket_counts(wanted))), f"doc_id {kind}, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))
    eligible = F.col("n_features") >= LEAST_WORDS
    drawn = scored.where(eligible).count() * percent // 100
    ranks = global_rank(scored.where(eligible), [F.col("score").desc(), F.col("doc_id").asc()])
    ranks = ranks.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranks.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return resample(docs, target)
