"""Quality rules, line de-duplication, near duplicates and benchmark overlaps on small made-up texts."""

from __future__ import annotations

import re
from itertools import combinations
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelwatch.llm import decontamination, line_dedup, near_duplicates, quality

DOCS = "doc_id long, text string, lang string, _text_hash string, kept int"


def table(spark, rows):
    """Rows of (doc_id, text) with more columns, two of them named like columns that the operators make."""
    return spark.createDataFrame([(i, text, "en", "mine", 7) for i, text in rows], DOCS)


def words(random: Random, n: int) -> str:
    return " ".join(f"{random.choice('abcdefgh')}{random.randrange(400)}" for _ in range(n))


def slow_repeats(text: str) -> int:
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
    grams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    return len({p for i, g in enumerate(grams) if grams.count(g) > 1 for p in range(i, i + 8)})


def test_quality_counts_equal_a_plain_count(spark):
    r = Random(1)
    block = words(r, 12)
    texts = [None, "", " \n\t ", "a b", f"{block} x {block}\n{block}", words(r, 300), "x " * 40, "line one\nline one\n\nline one &#*", f"ü é {block}"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rated = {x["doc_id"]: x for x in quality.rate_documents(table(spark, enumerate(texts)), labels).collect()}
    for i, text in enumerate(x or "" for x in texts):
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        found = rated[i]
        assert (found["n_words"], found["word_chars"]) == (len(w), sum(map(len, w)))
        assert (found["n_dup_lines"], found["n_repeat_words"]) == (len(lines) - len(set(lines)), slow_repeats(text))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["kept"] == (not found["base_failed"]) == (len(w) >= 20 and 100 * slow_repeats(text) <= 30 * len(w))


def test_cutoffs_reject_bad_texts_only_where_labels_prove_it(spark):
    r = Random(2)
    good = [(i, words(r, 40)) for i in range(300)]
    bad = [(i, words(r, 40).replace(" ", " ## ")) for i in range(300, 360)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(360) if i % 3], "doc_id long, quality int")
    kept = quality.keep_good_documents(table(spark, good + bad), labels)
    assert kept.columns == table(spark, []).columns
    assert {x["doc_id"] for x in kept.collect()} == set(range(300))
    few = quality.keep_good_documents(table(spark, good + bad), labels.limit(10))
    assert few.count() == 360


def test_binomial_bound(spark):
    row = spark.range(1).select(*(quality.binomial_cdf(F.lit(k), F.lit(n), 0.05) for k, n in ((0, 50), (3, 200), (40, 900)))).first()
    exact = [sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)) for k, n in ((0, 50), (3, 200), (40, 900))]
    assert list(row) == pytest.approx(exact)


def test_repeated_runs_go_and_first_copies_stay(spark):
    r = Random(3)
    long, lines = words(r, 60), "\n".join(words(r, 12) for _ in range(6))
    rows = [(1, f"own words\n{long}\nmore"), (2, f"others\n{long}"), (3, lines), (4, f"intro\n\n{lines}\nend"), (5, None), (6, ""), (7, long), (8, "short\nshort"), (8, "short\nshort"), (None, "x")]
    cut = line_dedup.remove_repeated_lines(table(spark, rows))
    assert cut.columns == [*table(spark, []).columns, "n_removed_lines"]
    texts = {(x["doc_id"], x["text"]) for x in cut.collect()}
    assert cut.count() == len(rows)
    assert texts == {(1, rows[0][1]), (2, "others"), (3, lines), (4, "intro\n\nend"), (5, None), (6, ""), (7, ""), (8, "short\nshort"), (None, "x")}


def test_long_runs_go_in_full_wherever_they_stand_first(spark):
    r = Random(8)
    common, end = words(r, 31), words(r, 20)
    stutter = "\n".join([common] * 4 + [end])
    rows = [(1, f"{common}\nother"), (2, f"{common}\n{end}"), (3, f"intro\n{common}\n{end}"), (4, stutter), (5, stutter)]
    pool = [words(r, r.choice((2, 9, 20, 31, 70))) for _ in range(9)]
    rows += [(i, "\n".join(r.choice(pool) for _ in range(r.randint(1, 9)))) for i in range(6, 60)]
    removed = {i: set() for i, _ in rows}
    for x in line_dedup.repeated_runs(table(spark, rows)).collect():
        removed[x["doc_id"]].update(range(x["first"], x["last"] + 1))
    assert removed[3] == {1, 2} and removed[5] == {0, 1, 2, 3, 4}
    seen: set[tuple[str, ...]] = set()
    for i, text in rows:
        lines = text.split("\n")
        for first, last in combinations(range(len(lines) + 1), 2):
            run = tuple(lines[first:last])
            if len(" ".join(run).split()) >= line_dedup.SURE_WORDS:
                assert run not in seen or removed[i].issuperset(range(first, last))
                seen.add(run)


def test_documents_in_several_rows_share_passages_with_others(spark):
    r = Random(7)
    first, second = ("\n".join(words(r, 12) for _ in range(5)) for _ in range(2))
    twice = (2, f"{second}\nbetween\n{first}")
    cut = line_dedup.remove_repeated_lines(table(spark, [(1, first), twice, twice, (3, f"intro\n{second}")]))
    assert sorted((x["doc_id"], x["text"]) for x in cut.collect()) == [(1, first), (2, f"{second}\nbetween"), (2, f"{second}\nbetween"), (3, "intro")]


def test_every_removed_line_stands_earlier_and_every_long_repeat_is_found(spark):
    r = Random(4)
    pool = [words(r, r.choice((3, 15, 30, 60))) for _ in range(12)]
    rows = [(i, "\n".join(r.choice(pool) if r.random() < 0.4 else words(r, r.randint(1, 40)) for _ in range(r.randint(1, 12)))) for i in range(60)]
    cut = {x["doc_id"]: x["text"].split("\n") for x in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    seen: set[str] = set()
    for i, text in rows:
        left = list(cut[i])
        for line in text.split("\n"):
            removed = not left or left[0] != line
            if removed:
                assert line in seen
            else:
                left.pop(0)
            if line in seen and len(line.split()) >= line_dedup.SURE_WORDS:
                assert removed
            seen.add(line)


def jaccard_classes(rows):
    sets = {}
    for i, text in rows:
        w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if x == old else x for i, x in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    r = Random(5)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two, words!"), (4, "...")]
    for _ in range(12):
        base = words(r, r.choice((4, 30, 120))).split()
        for _ in range(r.choice((1, 3, 25))):
            copy = list(base)
            for _ in range(r.choice((0, 0, 1, 2))):
                copy[r.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    found = {x["doc_id"]: (x["class_id"], x["n_links"]) for x in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    expected = jaccard_classes(rows)
    assert found == expected
    kept = near_duplicates.drop_near_duplicates(table(spark, [*rows, rows[2], (None, "no id at all here")]))
    assert sorted(x["doc_id"] or -1 for x in kept.collect()) == sorted([-1, *(i or -1 for i in {c for c, _ in expected.values()})])


def test_no_pair_at_the_threshold_is_left_out(spark):
    """Each pair shares 8 of 10 5-grams; 20 bands of 4 MinHash values would miss some of them."""
    rows = []
    for n in (37106, 89721, 162303, 192020, 229591, 256859, 271228, 282614, *range(40)):
        shared = " ".join(f"{letter}{n}" for letter in "abcdefghijkl")
        rows += [(len(rows), f"{shared} left"), (len(rows) + 1, f"{shared} right")]
    found = {(x["doc_id"], x["class_id"], x["n_links"]) for x in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert found == {(i, i - i % 2, 1) for i, _ in rows}


def test_texts_similar_to_one_text_only_share_its_class(spark):
    """Of each seven texts, six differ from the first in one word and from each other in two, which is too much."""
    rows = []
    for n in range(10):
        base = [f"w{n}x{i}" for i in range(60)]
        rows += [(7 * n + k, " ".join([*base[: 8 * k], *["changed"] * (k > 0), *base[8 * k + (k > 0) :]])) for k in range(7)]
    found = {(x["doc_id"], x["class_id"], x["n_links"]) for x in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert found == {(i, i - i % 7, 1 if i % 7 else 6) for i, _ in rows}


def test_benchmark_items_are_found_despite_substitutions(spark):
    item = [f"b{i}" for i in range(20)]
    changed = [*item[:5], "x", *item[6:12], "y", *item[13:]]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"Start. {' '.join(changed)} end"), (2, ", ".join(item).upper()), (3, words(Random(6), 200)), (4, None), (5, " ".join(item[3:9])), (None, " ".join(item)), (2, ", ".join(item).upper())]
    found = decontamination.overlaps(table(spark, rows), benchmark).collect()
    assert {(x["doc_id"], x["item_id"], x["first_word"], x["score"]) for x in found} == {(1, 1, 1, 16), (2, 1, 0, 20), (None, 1, 0, 20)}
    assert {x["doc_id"] for x in decontamination.drop_contaminated(table(spark, rows), benchmark).collect()} == {3, 4, 5}


def test_near_duplicates_move_little_of_long_texts(spark, monkeypatch):
    long = [f"w{i}" for i in range(3000)]
    docs = table(spark, [(1, " ".join(long)), (2, " ".join([*long, "more"])), (3, "a text of its own that resembles none")])
    by_tile, dealt = near_duplicates._by_tile, []
    monkeypatch.setattr(near_duplicates, "_by_tile", lambda frame: dealt.append(frame) or by_tile(frame))
    found = {x["doc_id"]: (x["class_id"], x["n_links"]) for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (3, 0)}
    lists = [c for c, kind in dealt[0].dtypes if kind.startswith("array")]
    assert max(len(row[c]) for row in dealt[0].collect() for c in lists) < 10


def test_dropping_near_duplicates_deals_out_each_text_once(spark, monkeypatch, capsys):
    docs = table(spark, [(1, "a b"), (2, "a b")])
    classes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), (F.col("doc_id") == 1).alias("first"))
    monkeypatch.setattr(near_duplicates, "near_duplicate_classes", lambda _: classes)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.drop_near_duplicates(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # one for the texts, one for the documents kept
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_tables(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality.keep_good_documents(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert decontamination.drop_contaminated(none, benchmark).count() == 0
