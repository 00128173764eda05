"""Importance resampling against a word-by-word version on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from parcelwatch.llm import importance_resampling as ir

DOCS = "doc_id long, text string, score string, weight string"


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up_texts() -> list[str | None]:
    r = Random(4)
    words = ["Apple", "b", "ÄRGER", "straße", "日本語", "x9", "it's", "a" * 500, " ", "E-mail", "\x7f"]
    return [None, "", " ", "one", "ends in a word", *(r.choice(" .\n").join(r.choices(words, k=r.randrange(60))) for _ in range(300)), "w" * 5000, "word " * 3000]


@pytest.mark.parametrize("piece", [64, 2**21])
def test_buckets_equal_those_of_single_words(monkeypatch, piece):
    monkeypatch.setattr(ir, "PIECE", piece)
    texts = made_up_texts()
    for column in (pa.array(texts), pa.array(["cut off", *texts])[1:], pa.array([], pa.string())):
        buckets, counts = ir.word_buckets(column)
        words = [plain_words(x) for x in column.to_pylist()]
        assert counts.tolist() == list(map(len, words))
        assert buckets.tolist() == [crc32(w.encode()) % 10_000 for x in words for w in x]


def test_draw_equals_a_plain_one(spark):
    texts = made_up_texts()
    target = [None, "Apple apple straße", "x9"]
    docs = spark.createDataFrame([(i, x, "mine", None) for i, x in enumerate(texts)], DOCS).repartition(3)
    got = ir.resample(docs, spark.createDataFrame([(x, 1) for x in target], "text string, doc_id int"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    s, t = (Counter(crc32(w.encode()) % 10_000 for x in part for w in plain_words(x)) for part in (texts, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want = {}
    for i, text in enumerate(texts):
        words = plain_words(text)
        weight = sum(gain[crc32(w.encode()) % 10_000] for w in words) // max(1, len(words))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [i, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((x for x in want.values() if x[1] >= 20), key=lambda x: (-x[3], x[0]))
    for rank, row in enumerate(eligible[: len(eligible) * 10 // 100], 1):
        row[4] = rank
    assert sorted(map(list, got.collect())) == sorted(want.values())


def test_draw_from_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert ir.resample(nothing, nothing).count() == 0
    twice = spark.createDataFrame([(1, "a " * 30, "", "")] * 20 + [(None, None, None, None)], DOCS)
    assert sorted(r["rank"] or 0 for r in ir.resample(twice, nothing).collect()) == [0] * 19 + [1, 2]
