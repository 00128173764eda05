"""A file that names the current one of two published folders, which runs replace by turns."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

NAME = "CURRENT"


def switch_to(spark: SparkSession, folder: str, target: str) -> None:
    """Makes ``target`` the current folder of ``folder`` in one step.

    The name is written beside the pointer first and then renamed over it, so
    a reader finds the old target or the new one, whenever a run stops.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    fresh, pointer = (fs.Path(f"{folder}/{x}") for x in (f".{NAME}-{uuid.uuid4().hex}", NAME))
    out = fresh.getFileSystem(conf).create(fresh)
    out.write(bytearray(target.encode()))
    out.close()
    overwrite = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(overwrite, 1)
    options[0] = overwrite.OVERWRITE
    files = fresh.getFileSystem(conf)
    fs.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(fresh), files.makeQualified(pointer), options)


def current(spark: SparkSession, folder: str) -> str:
    """The folder that ``switch_to`` named last."""
    return spark.read.text(f"{folder}/{NAME}", wholetext=True).first()[0]


def next_place(spark: SparkSession, folder: str) -> str:
    """The one of the two subfolders ``a`` and ``b`` of ``folder`` that isn't current.

    A run that overwrites it and then switches to it leaves the run before in place until the one after, so
    readers can finish, a failed run does no harm, and no more than two sets of files are ever kept.
    """
    try:
        return f"{folder}/{'b' if current(spark, folder).endswith('/a') else 'a'}"
    except AnalysisException:
        return f"{folder}/a"
