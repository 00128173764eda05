"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, documents so far, folder of tables) and returns the
documents it keeps; the last returns packed sequences. ``run`` stores what each
stage returns before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.decontamination import drop_contaminated
from parcelwatch.llm.line_dedup import remove_repeated_lines
from parcelwatch.llm.near_duplicates import drop_near_duplicates
from parcelwatch.llm.packing import packed_sequences
from parcelwatch.llm.quality import keep_good_documents as keep_good
from parcelwatch.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good(docs, labels)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those with nothing left go."""
    cut = remove_repeated_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = cut.where(~emptied)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenized documents packed into sequences; the tokenizer lies in the folder ``TOKENIZER_DIR``."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
