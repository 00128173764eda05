"""Running a streaming query into a keyed table with exactly-once results.

Each micro-batch is upserted with ``operators.upsert.upsert_latest``. The
stream's checkpoint records which input has been processed; a micro-batch
replayed after a failure carries the same batch id and rows, and the upsert is
idempotent, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.operators.upsert import BUCKET, DEFAULT_BUCKETS, read_upserted, upsert_latest
from parcelwatch.session import materialize
from parcelwatch.sources.tables import SCHEMAS

BATCH = "_batch"
#: Micro-batches that a folder of files is taken in.
BACKLOG_BATCHES = 4


def read_arrivals(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A city table read as a stream of Parquet files landing in ``source_dir``.

    Each micro-batch rewrites what it touches of the tables kept, so a long backlog is
    taken in few large batches: by default a batch may hold a quarter of the files that are there at the start.
    """
    if files_per_batch is None:
        files = spark.read.schema(SCHEMAS[table]).parquet(source_dir).inputFiles()
        files_per_batch = max(1, ceil(len(files) / BACKLOG_BATCHES))
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session already chose a state store.

    De-duplication and per-key aggregation state grows with the distinct keys
    ever seen; RocksDB holds it on executor disk, spread over the shuffle
    partitions, and checkpoints only the changes of each micro-batch, where
    the default provider would hold every key in executor memory. A restarted
    query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG, None) is None:
            spark.conf.set(CHANGELOG, "true")


#: Partitions of a stream's state, unless the cluster has more than half as many cores.
STATE_PARTITIONS = 32


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started in here split their state by the cluster's cores, not by the session's shuffle partitions, if these are more.

    Each micro-batch opens and commits a store for every partition and stateful step, even where
    nothing changed, so a session set up for large shuffles would spend most of its time on that.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True) -> None:
    """Runs ``on_batch`` on every micro-batch; with ``available_now`` it stops when input is drained.

    Batches in the ``update`` mode are stored first, as each use would bring the stream's state up to date again.
    """
    def on_stored_batch(batch: DataFrame, batch_id: int) -> None:
        on_batch(materialize(batch), batch_id)

    if stream.isStreaming:
        use_disk_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_stored_batch if output_mode == "update" else on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with few_state_partitions(stream.sparkSession) if output_mode == "update" else nullcontext():
        query = writer.start()
    if available_now:
        query.awaitTermination()


def upsert_batches(table_path: str, keys: Sequence[str], order: Sequence[str] | None = None,
                   buckets: int = DEFAULT_BUCKETS):
    """A ``foreachBatch`` function upserting each batch; without ``order`` the later batch wins."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if order else batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        upsert_latest(rows, table_path, keys, list(order) if order else [BATCH], buckets)

    return write


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """The table a stream keeps; empty (with ``schema``) until the first batch lands."""
    df = read_upserted(spark, table_path, schema) if schema is not None else spark.read.parquet(table_path)
    return df.drop(*[c for c in (BATCH, BUCKET) if c in df.columns])
