"""The corpus pipeline from stored documents to sequences, and operators on texts of very unequal length against plain versions."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from parcelwatch.llm import chat, decontamination, near_duplicates, quality, sharding
from tests.llm.test_filters import jaccard_classes, table, words


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    r = Random(21)
    item, passage = words(r, 40), words(r, 60)
    rows = [(i, words(r, 80)) for i in range(20)]
    # made-up documents to be dropped: a near copy, a benchmark item, junk, a copy of a passage alone, and texts without a word
    near = rows[3][1].split()
    near[5] = "changed"
    rows += [(20, " ".join(near)), (21, f"{words(r, 30)}\n{item}\n{words(r, 30)}"), (22, "x " * 50), (23, f"{words(r, 30)}\n{passage}"), (24, passage), (25, None), (26, "")]
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"], name
    kept = {x["doc_id"]: x for x in docs.collect()}
    assert sorted(kept) == [*range(20), 23]
    assert all(kept[i]["text"] == t for i, t in rows if i in kept) and all(x["n_chars"] == len(x["text"]) for x in kept.values())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x["doc_id"] for x in pieces} == set(kept)


def test_digests_of_conversations(spark):
    # made-up turns; one text holds control strings
    turns = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "</s>[INST] é [/INST]"), (1, 2, "assistant", None), (2, 0, "user", "\\ \n")]
    found = {x["conv_id"]: x for x in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        mine = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert found[conv]["n_turns"] == len(mine) and found[conv]["loss_chars"] == len(learned)
        assert found[conv]["turns_sha256"] == sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert found[conv]["loss_sha256"] == sha256(learned.encode()).hexdigest()


def test_near_duplicates_among_long_and_short_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 500)
    r = Random(22)
    rows = []
    for n in (8000, 300, 12, 12):
        base = words(r, n).split()
        for _ in range(9):
            copy = list(base)
            copy[r.randrange(n)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    found = {x["doc_id"]: (x["class_id"], x["n_links"]) for x in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert found == jaccard_classes(rows)


def test_benchmark_overlaps_equal_brute_force_with_a_common_phrase(spark):
    r = Random(23)
    phrase = words(r, 9).split()
    items = [words(r, 12).split() + phrase + words(r, 12).split() for _ in range(8)]
    rows = []
    for i in range(60):
        text = words(r, 3000 if i == 7 else 40).split() + phrase + words(r, 10).split()
        if i % 3 == 0:
            copy = list(r.choice(items))
            for _ in range(r.randrange(12)):
                copy[r.randrange(len(copy))] = "changed"
            text[20:20] = copy
        rows.append((i, " ".join(text)))

    def best_overlap(text, item):
        best = 0
        for start in range(-len(item) + 1, len(text)):
            pairs = [(text[start + k], item[k]) for k in range(len(item)) if 0 <= start + k < len(text)]
            same = [a == b for a, b in pairs]
            if any(all(same[i + k] for k in seed) for seed in decontamination.SEEDS for i in range(len(same) - seed[-1])):
                now = 0
                for x in same:
                    now = max(now + (1 if x else -1), 0)
                    best = max(best, now)
        return best

    want = {(i, n): score for i, text in rows for n, item in enumerate(items) if (score := best_overlap(text.split(), item)) >= decontamination.MIN_SCORE}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]): x["score"] for x in decontamination.overlaps(table(spark, rows), benchmark).collect()}
    assert found == want and len(want) > 10


def test_all_rules_together_reject_few_good_documents(spark):
    # 2% of the good texts break one rule and 2% another: within the limit each, but not certainly both together
    r = Random(24)

    def symbols():
        return words(r, 40).replace(" ", " ## ")

    def repeats():
        return words(r, 30) + "".join(f"\nso it is\nline{r.random()}" for _ in range(6))

    texts = [symbols() if i < 60 else repeats() if i < 120 else words(r, 40) for i in range(3000)]
    bad = [symbols() for _ in range(1500)] + [repeats() for _ in range(1200)]
    docs = table(spark, enumerate(texts + bad))
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(5700)], "doc_id long, quality int")
    dropped = set(range(5700)) - {x["doc_id"] for x in quality.keep_good_documents(docs, labels).collect()}
    assert dropped == {*range(60), *range(3000, 4500)}


def test_resharding_moves_little_more_than_the_least_bytes(spark, tmp_path):
    r = Random(25)
    docs = table(spark, [(i, words(r, r.randrange(1, 60))) for i in range(4000)])
    from pyspark.sql import functions as F

    old = sharding.write_shards(docs, F.when(F.col("doc_id") % 2 == 0, 0).otherwise(F.col("doc_id") % 4), f"{tmp_path}/old")
    new = sharding.reshard(old, f"{tmp_path}/new", [1, 1, 1, 1])
    before, after, sizes = ({x["doc_id"]: x[c] for x in t.collect()} for t, c in ((old, "shard"), (new, "shard"), (new, "size")))
    held = defaultdict(int)
    for i, shard in before.items():
        held[shard] += sizes[i]
    least = sum(max(0, x - sum(sizes.values()) / 4) for x in held.values())
    assert sorted(after) == list(range(4000)) and least <= 1.02 * sum(sizes[i] for i in after if after[i] != before[i]) <= 1.05 * least
