"""Quality rules whose cutoffs are chosen under a bound on wrongly rejected documents.

Every document gets counts of its words, symbols, repeated lines and repeated
passages. Each rule compares one share made of these counts with a cutoff. The
cutoffs are not set by hand: labelled good documents are a holdout on which the
exact binomial test says how strict the rules may be together in each language
before they reject more good documents than allowed.
"""

from __future__ import annotations

from functools import reduce
from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.columns import original, set_aside
from parcelwatch.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Of the good documents of a stratum, the share that all rules together may reject.
FALSE_REJECTION = 0.05
#: Chance that this bound fails in any stratum.
ERROR = 0.05
#: Of the labelled documents that a stricter cutoff rejects in addition, the least share that must be bad ones.
PRECISION = 0.9

#: Cutoffs tried for each share, from lax to strict; a document above the cutoff is rejected.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02),
    "duplicate_line_share": (0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.25, 0.2, 0.15, 0.1, 0.05),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``_words``: words inside an 8-word window that occurs at least twice.

    Equal windows meet by sorting their hashes, so the cost stays close to
    linear in the length of a text; texts without a repeated window skip the sort.
    """
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    windows = F.transform(F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(
        "_sorted",
        lambda x, k: F.get("_sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("_sorted", k + 1)["h"].eqNullSafe(x["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"],
    )
    return (
        frame.withColumn("_hashes", hashes)
        .withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_hashes", "_windows", "_sorted")
    )


def _with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed`` and the shares that the rules compare.

    Store the result before filtering it: a filter moved below these steps
    would work the counts out once for each time it names them. A null text counts as a text without words. Columns of ``docs`` that bear
    one of the added names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    frame = _repeated_words(docs.withColumn("_words", words))
    frame = (
        frame.withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("duplicate_line_share", F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)))
        .drop("_words", "_lines")
    )
    return (
        frame.withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
        .withColumn("repeated_word_share", F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    step = log(p) - log(1 - p)
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")),
        F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("total")),
        lambda a, i: F.struct(
            F.when(i == 0, n * log(1 - p)).otherwise(a["term"] + F.log((n - i + 1) / i) + step).alias("term"),
            (a["total"] + F.exp(F.when(i == 0, n * log(1 - p)).otherwise(a["term"] + F.log((n - i + 1) / i) + step))).alias("total"),
        ),
        lambda a: a["total"],
    )


def select_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """For each stratum, the cutoffs that reject most bad documents within the bound: (stratum, one column per share).

    ``counted`` has ``base_failed`` and the shares of ``CUTOFFS``; ``labels`` has doc_id and quality (1: good).
    Every combination of cutoffs, a rule left out among them, is tested against the
    hypothesis that it rejects more than ``FALSE_REJECTION`` of the good documents.
    All combinations in all strata share ``ERROR`` equally (Bonferroni), so the
    bound holds for the one that is picked. Of those that pass, the one is picked whose rejected bad
    documents best outweigh the good ones (``PRECISION``), the laxest of equals. A rule
    that is left out is null and rejects nothing. Documents that already fail the base rules take no part.
    """
    quality = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    holdout = counted.where(~F.col("base_failed")).select("doc_id", stratum, *CUTOFFS).join(quality, "doc_id")
    # how many of a rule's cutoffs a document exceeds; only counts of these few levels go on
    exceeded = [reduce(lambda a, b: a + b, (F.coalesce(F.col(share) > cutoff, F.lit(False)).cast("int") for cutoff in cutoffs)).alias(f"_{share}") for share, cutoffs in CUTOFFS.items()]
    levels = holdout.select(stratum, "_quality", *exceeded).groupBy(stratum, *(f"_{share}" for share in CUTOFFS))
    levels = levels.agg(F.count_if(F.col("_quality") == 1).alias("_good"), F.count_if(F.col("_quality") == 0).alias("_bad"))

    # a combination is a number with a digit for each rule: the place of its cutoff, counted from the strictest, or
    # the number of cutoffs if the rule is left out; documents that exceed more cutoffs than the digit are rejected
    sizes = [len(cutoffs) + 1 for cutoffs in CUTOFFS.values()]
    digits = {share: (F.floor(F.col("_choice") / prod(sizes[:i])) % sizes[i]).cast("int") for i, share in enumerate(CUTOFFS)}
    rejected = reduce(lambda a, b: a | b, (F.col(f"_{share}") > digit for share, digit in digits.items()))
    choices = levels.withColumn("_choice", F.explode(F.sequence(F.lit(0), F.lit(prod(sizes) - 1)))).groupBy(stratum, "_choice")
    choices = choices.agg(F.sum("_good").alias("_n"), *(F.sum(F.when(rejected, F.col(x)).otherwise(0)).alias(f"{x}_rejected") for x in ("_good", "_bad")))

    strata = F.broadcast(levels.agg(F.count_distinct(F.coalesce(F.col(stratum).cast("string"), F.lit(""))).alias("_strata")))
    n, k = F.col("_n"), F.col("_good_rejected")
    # beyond the mean the test cannot pass, so the sum is cut short there
    chance = binomial_cdf(F.least(k, F.ceil(FALSE_REJECTION * n)), n, FALSE_REJECTION)
    passed = (k < FALSE_REJECTION * n) & (chance <= F.lit(ERROR / prod(sizes)) / F.col("_strata"))
    gain = F.col("_bad_rejected") - PRECISION / (1 - PRECISION) * k
    order = F.struct(F.when(passed, gain).otherwise(-1.0), reduce(lambda a, b: a + b, digits.values()), "_choice")
    picked = choices.crossJoin(strata).groupBy(stratum).agg(F.max(F.struct(order.alias("order"), passed.alias("passed"), *(digit.alias(share) for share, digit in digits.items()))).alias("best"))
    limits = (F.when(F.col("best.passed"), F.get(F.array(*map(F.lit, reversed(cutoffs))), F.col(f"best.{share}"))).alias(f"max_{share}") for share, cutoffs in CUTOFFS.items())
    return picked.select(stratum, *limits)


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``counted`` with ``kept``: false if the base rules fail or a share exceeds its stratum's cutoff."""
    limits = cutoffs.withColumnRenamed(stratum, "_stratum")
    above = reduce(lambda a, b: a | b, (F.coalesce(F.col(share) > F.col(f"max_{share}"), F.lit(False)) for share in CUTOFFS))
    joined = counted.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~above).drop("_stratum", *(f"max_{share}" for share in CUTOFFS))


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, and any more columns) with its counts and the verdict ``kept``.

    Every row gets a verdict, repeated rows each their own. Null and empty texts
    fail the base rules. Documents of a language without labels meet the base
    rules only; so does every document if there are no labels.
    """
    counted = stored(_with_counts(docs))
    return judge(counted, select_cutoffs(counted, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, with all their columns as they were."""
    needed = ("doc_id", "text", "lang")
    return rate_documents(set_aside(docs, *needed), labels).where("kept").select(*original(docs, *needed))


def document_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    counted = stored(_with_counts(docs).select("doc_id", "lang", *COUNTS, "base_failed", *CUTOFFS))
    return judge(counted, select_cutoffs(counted, labels)).select("doc_id", *COUNTS, "base_failed", "kept")
