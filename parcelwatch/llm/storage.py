"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FOLDERS: dict[str, str] = {}


def run_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster
    session without it is refused, as executors could not read each other's
    files. The folder goes when the application ends.
    """
    context = spark.sparkContext
    if context.applicationId not in _FOLDERS:
        root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
        if root is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="corpus-")
        path = context._jvm.org.apache.hadoop.fs.Path(root, f"corpus-{uuid.uuid4().hex}")
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)
        _FOLDERS[context.applicationId] = path.toString()
    return _FOLDERS[context.applicationId]


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet and read it back.

    Later steps start from the files, so a lost executor costs a re-read and
    not the whole computation, and each step reads only its own columns.
    """
    path = f"{run_folder(frame.sparkSession)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
