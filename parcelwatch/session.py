"""Where jobs keep their written tables, and session settings they rely on.

Jobs cut long lineages and land results in the shared folder that the cluster
names in ``spark.checkpoint.dir``, so a lost executor never loses a finished
stage. Published outputs go under ``parcelwatch.output.dir`` when set, else
under the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "parcelwatch.output.dir"


#: The checkpoint folder and the folder for passing data, of each application.
_ROOTS: dict[str, str] = {}
_STAGING: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, the same for the whole application.

    It is read from ``spark.checkpoint.dir``, or else is the one that
    ``setCheckpointDir`` was given. Only a local session without either (a test or
    a laptop run) gets a fresh private folder; a cluster session without one
    is an error, because a machine-local folder would not survive a lost
    executor.
    """
    context = spark.sparkContext
    if context.applicationId not in _ROOTS:
        value = context.getConf().get("spark.checkpoint.dir")
        if not value and context.getCheckpointDir():
            # Spark adds a folder of its own to the one it was given
            value = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
        if not value:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
            value = tempfile.mkdtemp(prefix="parcelwatch-checkpoints-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(value)
        _ROOTS[context.applicationId] = value.rstrip("/")
    return _ROOTS[context.applicationId]


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and files that jobs publish."""
    value = spark.conf.get(OUTPUT_CONF, None)
    return value.rstrip("/") if value else f"{work_dir(spark)}/parcelwatch-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for data that this application passes on.

    Spark removes all of them when the application ends.
    """
    context = spark.sparkContext
    if context.applicationId not in _STAGING:
        path = context._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/parcelwatch-staging/{uuid.uuid4().hex}")
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)
        _STAGING[context.applicationId] = path.toString()
    return f"{_STAGING[context.applicationId]}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Makes a local Python package importable on executors (once per application).

    Python data sources and their transports are unpickled on executors by
    module name. Where the package is not installed on the cluster, it is
    zipped on the driver and sent to them with ``addPyFile``.
    """
    import shutil

    app = spark.sparkContext.applicationId
    key = (app, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="parcelwatch-pyfiles-")
    parent, name = os.path.split(os.path.abspath(package_dir))
    archive = shutil.make_archive(os.path.join(staging, name), "zip", root_dir=parent, base_dir=name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Writes ``df`` once to the shared checkpoint folder and returns a frame reading it.

    Used for intermediates that several branches of one job read (the
    complaint extract, the cohort): they are computed once instead of once
    per branch, and a lost executor re-reads them instead of recomputing.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
