"""Removal of line runs that already stand elsewhere in the corpus.

Each document is read as a sequence of lines that have a word. A gram is the
shortest run of lines from a given line on that has ``MIN_WORDS`` words. Winnowing
picks, from the grams that start within any ``SURE_WORDS - MIN_WORDS`` words, the
one with the smallest hash as a fingerprint. Documents that share a run of
``SURE_WORDS`` words therefore share a fingerprint, whatever surrounds the run.
Every fingerprint is compared with its first place in the corpus only, so the
work stays linear however often a passage repeats, and the match is extended
line by line both ways, as far as the next fingerprint of a shared run can be.

The first place may share less of a run than a later one does. So the shortest runs
of ``SURE_WORDS`` words from every line on, and up to every line, are looked up as
a whole too. They cover every longer run, which therefore goes wherever it stands again.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.llm.columns import original, set_aside
from parcelwatch.llm.storage import stored

#: Shorter matches are left alone.
MIN_WORDS = 25
#: Repeated runs of so many words are always found, in full.
SURE_WORDS = 50

#: A row of the corpus; rows that agree in both are one document.
KEY = ("doc_id", "_text_hash")


def hashed_lines(docs: DataFrame, min_words: int = MIN_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """Every line that has a word, with its fingerprint and its long runs.

    Columns: the key, ``line`` (from 0), ``runs`` (``first`` and ``last`` line and hash of
    the shortest runs of ``sure_words`` words that start or end here), and ``print``, null where
    the gram from this line on is not selected: its ``last`` line, ``gram`` (hash), ``before``
    and ``after`` (hash and number of the lines within ``sure_words`` words on either side).
    """
    hashed = F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    # a document that stands in several rows is read once, or each of its lines would count as often
    once = docs.where("text is not null").groupBy("doc_id", F.xxhash64("text").alias("_text_hash")).agg(F.first(hashed).alias("lines"))
    lines = once.select(*KEY, F.posexplode("lines").alias("line", "content")).select(*KEY, "line", "content.*").where("words > 0")

    by_line = Window.partitionBy(*KEY).orderBy("line")
    by_word = Window.partitionBy(*KEY).orderBy("start")
    gram = by_word.rangeBetween(0, min_words - 1)
    lines = lines.withColumn("start", F.sum("words").over(by_line) - F.col("words"))
    lines = lines.withColumn(
        "gram", F.when(F.sum("words").over(gram) >= min_words, F.xxhash64(F.collect_list("hash").over(gram)))
    ).withColumn("last", F.max("line").over(gram))
    # the rightmost of equal minima, as in winnowing: it stays selected for as many windows as possible
    smallest = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", (-F.col("start")).alias("start"))))
    lines = lines.withColumn("picked", -smallest.over(by_word.rangeBetween(0, sure_words - min_words))["start"])
    picked_by = F.collect_set("picked").over(by_word.rangeBetween(min_words - sure_words, 0))
    lines = lines.withColumn("selected", F.array_contains(picked_by, F.col("start")))

    from_here = by_word.rangeBetween(0, sure_words - 1)
    to_here = Window.partitionBy(*KEY).orderBy("end").rangeBetween(1 - sure_words, 0)
    lines = lines.withColumn("end", F.col("start") + F.col("words"))
    starting = F.when(
        F.sum("words").over(from_here) >= sure_words,
        F.struct(F.col("line").alias("first"), F.max("line").over(from_here).alias("last"), F.xxhash64(F.collect_list("hash").over(from_here)).alias("run")),
    )
    # if the run is too short without this line, it is also the one that starts at its first line
    ending = F.when(
        F.sum("words").over(to_here) - F.col("words") >= sure_words,
        F.struct(F.min("line").over(to_here).alias("first"), F.col("line").alias("last"), F.xxhash64(F.collect_list("hash").over(to_here)).alias("run")),
    )
    lines = lines.withColumn("runs", F.array_compact(F.array(starting, ending)))

    # a run of sure_words words has a fingerprint in every sure_words words, so no match goes on further than that
    near = F.collect_list(F.struct("hash", "line", "start"))
    before = F.filter(near.over(by_line.rowsBetween(-sure_words, -1)), lambda x: x["start"] >= F.col("start") - sure_words)
    after = F.filter(near.over(by_line.rowsBetween(1, sure_words)), lambda x: x["start"] < F.col("start") + F.col("words") + sure_words)
    lines = lines.withColumn("before", before).withColumn("after", after)
    around = (F.transform(x, lambda y: F.struct(y["hash"], y["line"])).alias(x) for x in ("before", "after"))
    return lines.select(*KEY, "line", "runs", F.when(F.col("selected"), F.struct("last", "gram", *around)).alias("print"))


def _common_prefix(a: Column, b: Column) -> Column:
    """How many leading elements two arrays of hashes share."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """Runs of lines that stand at an earlier place too: the key, ``first`` and ``last`` line.

    Places are ordered by doc_id, then by a hash of the text, then by line.
    """
    lines = stored(hashed_lines(docs, min_words, sure_words))
    prints = lines.where("print is not null").select(*KEY, "line", "print.*")
    place = F.struct(*KEY, "line")
    firsts = prints.groupBy("gram").agg(
        F.min(place).alias("origin"), F.max(place).alias("end"), F.min_by(F.struct(F.col("before.hash").alias("back"), F.col("after.hash").alias("next")), place).alias("context")
    ).where("origin < end")
    repeats = prints.join(firsts.drop("end"), "gram").where(place > F.col("origin"))
    back = _common_prefix(F.reverse("before.hash"), F.reverse("context.back"))
    ahead = _common_prefix(F.col("after.hash"), F.col("context.next"))
    extended = repeats.select(
        *KEY,
        F.coalesce(F.get("before.line", F.size("before") - back), F.col("line")).alias("first"),
        F.greatest("last", F.get("after.line", ahead - 1)).alias("last"),
    )

    runs = lines.select(*KEY, F.inline("runs"))
    place = F.struct(*KEY, "first")
    firsts = runs.groupBy("run").agg(F.min(place).alias("origin"), F.count("*").alias("places")).where("places > 1")
    return extended.union(runs.join(firsts.drop("places"), "run").where(place > F.col("origin")).select(*KEY, "first", "last"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``n_removed_lines``.

    The first copy of every run stays. Null and empty texts stay as they are; a
    text that repeats as a whole becomes empty. Rows that agree in doc_id and
    text are one document and get the same text. Other columns pass through, but
    for one named ``n_removed_lines``, which is replaced.
    """
    docs = docs.drop("n_removed_lines")
    runs = repeated_runs(docs, min_words, sure_words)
    removed = runs.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("_removed"))
    removed = removed.select(F.col("doc_id").alias("_doc_id"), F.col("_text_hash").alias("_hash"), "_removed")
    joined = set_aside(docs, "doc_id", "text").withColumn("_text_hash", F.xxhash64("text")).join(
        removed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_hash") == F.col("_hash")), "left"
    )
    joined = joined.withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumns(
        {"text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text), "n_removed_lines": F.coalesce(F.size("_removed"), F.lit(0))}
    ).select(*original(docs, "doc_id", "text"), "n_removed_lines")


def deduplicated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document or line already has."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
