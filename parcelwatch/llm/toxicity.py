"""Toxicity scores: gradient-boosted trees on dense text features, calibrated isotonically.

The features are densities of insulting words, second-person words near them,
capitals, punctuation and words with symbols in place of letters. Besides a short
list of insults, the lexicon holds words and word beginnings that the labels
show to be typical of toxic texts, so that other languages and inflected forms count too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored
from parcelwatch.llm.words import words

#: Labelled rows that the model learns from at most, chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
#: Parts of the training rows. The terms counted for a training text come from the other parts.
PARTS = 4
#: Terms taken from the labels at most.
LEARNED_TERMS = 2_000
#: Toxic texts that a term must occur in, and how much likelier it must be there.
MIN_TEXTS, MIN_ODDS = 3, 20
STEMS = (4, 5)
NEAR = 5

INSULTS = (
    "arrogant", "asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "crap", "disgusting", "dumb", "fool", "freak", "garbage", "idiot",
    "imbecile", "jerk", "liar", "loser", "moron", "pathetic", "pig", "psycho", "scum", "shit", "shut", "stupid", "trash", "ugly", "vermin", "worthless",
)
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "tu", "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted", "vos")

FEATURES = ("insults", "learned_words", "learned_stems", "hits", "near_second_person", "second_person", "capitals", "exclamations", "punctuation", "obfuscated", "length")


def _terms(text_words: Column) -> Column:
    """The distinct words of a text, marked 0, and their beginnings, marked by length."""
    stems = [F.transform(F.filter(text_words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.lit(f"{n}:"), F.substring(w, 1, n))) for n in STEMS]
    return F.array_distinct(F.concat(F.transform(text_words, lambda w: F.concat(F.lit("0:"), w)), *stems))


def learn_terms(training: DataFrame) -> dict[int, list[str]]:
    """Terms typical of toxic texts: under -1 from all parts, under each part from the others.

    ``training`` has words, toxic and part. Returns ``LEARNED_TERMS`` terms each at most, those in most toxic texts.
    """
    sizes = {(r["part"], r["toxic"]): r["count"] for r in training.groupBy("part", "toxic").count().collect()}
    counts = training.select("part", "toxic", F.explode(_terms(F.col("words"))).alias("term")).groupBy("term").agg(
        *(F.count_if((F.col("part") == p) & (F.col("toxic") == t)).alias(f"n{t}_{p}") for p in range(PARTS) for t in (0, 1))
    )
    counts = stored(counts.where(" + ".join(f"n1_{p}" for p in range(PARTS)) + f" >= {MIN_TEXTS}"))
    found = {}
    for left_out in range(-1, PARTS):
        used = [p for p in range(PARTS) if p != left_out]
        seen = [reduce(lambda a, b: a + b, (F.col(f"n{t}_{p}") for p in used)) for t in (0, 1)]
        texts = [sum(sizes.get((p, t), 0) for p in used) + 1 for t in (0, 1)]
        odds = (seen[1] / texts[1]) / ((seen[0] + 0.5) / texts[0])
        typical = counts.where((seen[1] >= MIN_TEXTS) & (odds >= MIN_ODDS)).orderBy(seen[1].desc(), "term").limit(LEARNED_TERMS)
        found[left_out] = [r["term"] for r in typical.select("term").collect()]
    return found


def _features(terms: dict[int, list[str]], part: Column | None = None) -> dict[str, Column]:
    """The features of a row with text and words; with ``part``, terms learned without the row's own part."""
    found = {k: {n: [x.split(":", 1)[1] for x in v if x.startswith(f"{n}:")] for n in (0, *STEMS)} for k, v in terms.items()}

    def learned(w: Column, sizes: tuple[int, ...]) -> Column:
        def by(key: int) -> Column:
            return reduce(lambda a, b: a | b, ((w if n == 0 else F.substring(w, 1, n)).isin(found[key][n]) for n in sizes))

        if part is None:
            return by(-1)
        return reduce(lambda rest, p: F.when(part == p, by(p)).otherwise(rest), range(PARTS), F.lit(False))

    n = F.greatest(F.size("words"), F.lit(1))
    chars = F.greatest(F.length("text"), F.lit(1))
    persons = F.array(*map(F.lit, SECOND_PERSON))

    def is_hit(w: Column) -> Column:
        return w.isin(*INSULTS) | learned(w, (0, *STEMS))

    def count(test) -> Column:
        return F.size(F.filter("words", test))

    def near(w: Column, i: Column) -> Column:
        return is_hit(w) & F.arrays_overlap(F.slice("words", F.greatest(i - NEAR + 1, F.lit(1)), F.lit(2 * NEAR + 1)), persons)

    return {
        "insults": count(lambda w: w.isin(*INSULTS)) / n,
        "learned_words": count(lambda w: learned(w, (0,))) / n,
        "learned_stems": count(lambda w: learned(w, STEMS)) / n,
        "hits": F.log1p(count(is_hit)),
        "near_second_person": count(near) / n,
        "second_person": count(lambda w: w.isin(*SECOND_PERSON)) / n,
        "capitals": F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")) / chars,
        "exclamations": F.regexp_count("text", F.lit("[!?]")) / chars,
        "punctuation": F.regexp_count("text", F.lit(r"\p{Punct}")) / chars,
        "obfuscated": F.regexp_count("text", F.lit(r"\p{L}[0-9@$*!]+\p{L}")) / n,
        "length": F.log1p(n),
    }


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, list[str]], PipelineModel] | None:
    """Learn terms, trees and calibration from ``labels`` (doc_id, toxic); None unless both kinds of text are there.

    Of the labels at most ``TRAINING_ROWS`` are used. One part of them calibrates the trees that the others grow.
    """
    clean = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # so few rows that every task can hold them
    training = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    training = stored(training.select("toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part"), "text", words("text").alias("words")))
    calibrates = F.col("part") == PARTS - 1
    kinds = training.groupBy("toxic").agg(F.count_if(calibrates).alias("a"), F.count_if(~calibrates).alias("b")).collect()
    if len(kinds) < 2 or not all(r["a"] and r["b"] for r in kinds):
        return None
    terms = learn_terms(training)
    rows = stored(training.select("toxic", "part", *(x.cast("double").alias(k) for k, x in _features(terms, F.col("part")).items())).coalesce(4))
    trees = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, seed=1)])
    grown = trees.fit(rows.where(~calibrates))
    held = grown.transform(rows.where(calibrates)).select("toxic", vector_to_array("rawPrediction")[1].alias("margin"))
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(held)
    return terms, PipelineModel([*grown.stages, isotonic])


def score(docs: DataFrame, model: tuple[dict[int, list[str]], PipelineModel] | None) -> DataFrame:
    """doc_id and ``score``, the probability that the whole text is toxic, for each row of ``docs``.

    Null texts score like empty ones; without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    terms, (*trees, isotonic) = model[0], model[1].stages
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words("text"))
    rows = texts.select("doc_id", *(x.cast("double").alias(k) for k, x in _features(terms).items()))
    margins = PipelineModel(trees).transform(rows).select("doc_id", vector_to_array("rawPrediction")[1].alias("margin"))
    return isotonic.transform(margins).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = score(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
