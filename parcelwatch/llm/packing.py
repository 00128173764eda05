"""Harmonic packing of tokenized documents into training sequences.

The classes are the capacity and its halves: 1/1, 1/2, 1/4 and so on. A document is
cut into pieces that have exactly these lengths, largest first, so that each class
occurs at most once beyond the full sequences. Every sequence of the class 1/m holds
m pieces and is full. What is left of a class at its end forms shorter sequences whose
lengths are powers of two, which need no padding either.

Where a piece goes follows from its number within its class alone. Tasks number their
own pieces, and the counts of the tasks before them, a few numbers each, make these
numbers global; no task waits for another's documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored

CAPACITY = 1024
#: The id after each document.
END = 0
#: How byte-level tokenizers cut a text before they look at its bytes.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs without a cut, for which merging pairs one after the other would take time with the square of their length.
_LONG_RUN = re.compile(r"\S{400}|\s{400}")


def _byte_values() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, 256 and up for others."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


class Encoder:
    """Token ids as little-endian unsigned 32-bit numbers, as the ``tokenizers`` library gives them.

    Where a byte-level tokenizer's ids follow the order of its merges, ``tiktoken`` finds the same ids in a
    fraction of the time. It is left out for texts with special tokens or very long words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        self.special = [x["content"] for x in settings["added_tokens"]]
        self.fast = self._by_rank(settings)

    def _by_rank(self, settings: dict):
        """The tokenizer as an encoding of ``tiktoken``, or None if that could give other ids."""
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not settings["normalizer"]
        if not plain or model["type"] != "BPE" or model.get("dropout") or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            return None
        merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
        byte = _byte_values()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token not in self.special}
        if any(a >= b for a, b in zip(merged, merged[1:])) or len(ranks) != 256 + len(merged) or merged[0] < max(ranks[bytes([x])] for x in range(256)):
            return None
        from tiktoken import Encoding

        return Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def slow(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.fast is None or any(x in text for x in self.special) or _LONG_RUN.search(text):
            return self.slow(text)
        return self.fast.encode_to_numpy(text).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _tokenize(definition, capacity: int):
    """Adds a document's ids and how many pieces of each class its task has cut before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # workers outlive their tasks, and so does the tokenizer that they have read
        encoder = _encoder(definition.value)
        classes = capacity.bit_length()
        task, cut = TaskContext.get().partitionId(), np.zeros(classes, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(x or "") + END.to_bytes(4, "little") for x in rows["text"].to_pylist()]
                tokens = np.array([len(x) // 4 for x in ids])
                pieces = tokens[:, None] >> np.arange(classes)
                pieces[:, :-1] &= 1
                before = cut + np.cumsum(pieces, axis=0) - pieces
                cut = before[-1] + pieces[-1]
                lists = pa.ListArray.from_arrays(np.arange(0, before.size + 1, classes, dtype=np.int32), before.ravel())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(ids, pa.binary()), pa.array(tokens), pa.array(np.full(len(ids), task)), lists], ["doc_id", "ids", "doc_tokens", "task", "before"]
                )

    return run


def _sequences(tokenized: DataFrame, capacity: int) -> DataFrame:
    """For each task and class: pieces of the class in earlier tasks and in all, and the class's first sequence."""
    classes = capacity.bit_length()
    size = F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("size")
    counts = tokenized.groupBy("task").agg(
        F.array(*(F.sum(F.shiftright("doc_tokens", k) if k == classes - 1 else F.shiftright("doc_tokens", k).bitwiseAND(F.lit(1))) for k in range(classes))).alias("n")
    )
    counts = counts.select("task", "n", size).withColumn("n", F.get("n", F.col("size")))
    earlier = F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")
    totals = counts.groupBy("size").agg(F.sum("n").alias("total"))
    fit = F.expr(f"shiftleft(1L, {classes - 1} - size)")
    totals = totals.withColumn("fit", fit).withColumn("full", F.floor(F.col("total") / F.col("fit"))).withColumn("left", F.col("total") % F.col("fit"))
    made = F.col("full") + F.bit_count("left")
    # a row for each power of two up to the capacity
    first = F.sum(made).over(Window.partitionBy(F.lit(0)).orderBy(F.desc("size"))) - made
    return counts.withColumn("earlier", earlier).drop("n").join(totals.withColumn("first", first).drop("total"), "size")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the tokenized documents and their places in sequences of at most ``capacity`` tokens.

    Takes doc_id and text and returns for each piece: doc_id, ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (where the piece starts in its sequence).
    A document ends with the id ``END``, so a null or empty text is one piece of one id.
    Every sequence is as long as the capacity or another power of two: nothing is padded.
    ``capacity`` is a power of two. Repeated rows are packed once each.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokenized = stored(
        docs.select("doc_id", "text").mapInArrow(_tokenize(definition, capacity), f"doc_id {id_type}, ids binary, doc_tokens long, task long, before array<long>")
    )
    places = stored(_sequences(tokenized, capacity))

    largest = capacity.bit_length() - 1
    whole = F.shiftright("doc_tokens", largest)
    full = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), whole), lambda i: i < whole), lambda i: F.struct(F.lit(largest).alias("size"), (i * capacity).alias("start"), i.alias("i")))
    rest = F.filter(F.array(*(F.lit(k) for k in reversed(range(largest)))), lambda k: F.getbit("doc_tokens", k) == 1) if largest else F.array().cast("array<int>")
    rest = F.transform(
        rest,
        # the larger pieces before this one are the number's higher bits
        lambda k: F.struct(k.alias("size"), (F.col("doc_tokens") - F.pmod("doc_tokens", F.pow(F.lit(2), k + 1).cast("long"))).alias("start"), F.lit(0).cast("long").alias("i")),
    )
    pieces = tokenized.select("*", F.explode(F.concat(full, rest)).alias("piece")).select(
        "doc_id",
        "doc_tokens",
        "task",
        F.col("piece.size").alias("size"),
        F.col("piece.start").alias("start"),
        F.pow(F.lit(2), "piece.size").cast("long").alias("length"),
        (F.get("before", F.col("piece.size")) + F.col("piece.i")).alias("number"),
        F.expr("substring(ids, int(4 * piece.start + 1), int(4 * pow(2, piece.size)))").alias("ids"),
    )
    placed = pieces.join(places, ["task", "size"]).withColumn("number", F.col("earlier") + F.col("number"))
    over = F.col("number") - F.col("full") * F.col("fit")
    # the pieces left over are dealt into groups, one for each bit of their count, largest first; a piece's
    # group is the highest bit in which its number differs from the count
    bit = F.length(F.bin(over.bitwiseXOR(F.col("left")))) - 1
    group = F.pow(F.lit(2), bit).cast("long")
    in_full = over < 0
    sequence = F.when(in_full, F.floor(F.col("number") / F.col("fit"))).otherwise(F.col("full") + F.bit_count(F.floor(F.col("left") / (2 * group))))
    slot = F.when(in_full, F.col("number") % F.col("fit")).otherwise(over % group)
    return placed.select("doc_id", "start", "length", "ids", "doc_tokens", (F.col("first") + sequence).alias("sequence_id"), (slot * F.col("length")).alias("offset"))


def packed_sequences(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of ``pack`` with a checksum in place of their ids."""
    return pack(docs, tokenizer_file).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences, with the tokenizer file that the folder ``TOKENIZER_DIR`` has."""
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
