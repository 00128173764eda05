"""Resharding that moves the fewest bytes.

A sharded table lies in one folder per shard and bucket of texts. Given what each
shard holds and what each is to hold, a minimum-cost flow says how many bytes go from
which shard to which. The amounts are met with blocks, small parts of a bucket whose
sizes are all that the driver sees. Only buckets with a block that leaves are
rewritten; all other files stay as they are.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.llm.storage import run_folder

#: Buckets of a shard (by text, so that equal texts stay together) and blocks of a bucket (by doc_id, so that
#: a text with very many copies can still be divided).
BUCKETS, BLOCKS = 16, 256
SHARDS = 8


def cheapest_flow(held: Sequence[int], wanted: Sequence[int], cost: Sequence[Sequence[int]] | None = None) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard: a minimum-cost flow by shortest augmenting paths.

    ``cost`` is the price of a byte from old shard i to new shard j; by default 0 if they
    are the same shard, else 1. ``wanted`` sums to at least what ``held`` sums to.
    """
    if sum(wanted) < sum(held):
        raise ValueError("the new capacities don't hold all bytes")
    price = cost or [[int(i != j) for j in range(len(wanted))] for i in range(len(held))]
    flow = dict.fromkeys(((i, j) for i in range(len(held)) for j in range(len(wanted))), 0)
    left, room = list(held), list(wanted)
    while any(left):
        # nodes: ("old", i) and ("new", j); an edge back exists where bytes already flow
        best = {("old", i): 0 for i, x in enumerate(left) if x}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        queue = deque(best)
        while queue:
            node = queue.popleft()
            side, k = node
            steps = [(("new", j), price[k][j]) for j in range(len(wanted))] if side == "old" else [(("old", i), -price[i][k]) for i in range(len(held)) if flow[i, k]]
            for to, step in steps:
                if best[node] + step < best.get(to, float("inf")):
                    best[to], came[to] = best[node] + step, node
                    queue.append(to)
        node = min((("new", j) for j, x in enumerate(room) if x and ("new", j) in best), key=lambda x: (best[x], x))
        path = [node]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        amount = min([left[path[0][1]], room[node[1]], *(flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "new")])
        for a, b in zip(path, path[1:]):
            flow[(a[1], b[1]) if a[0] == "old" else (b[1], a[1])] += amount if a[0] == "old" else -amount
        left[path[0][1]] -= amount
        room[node[1]] -= amount
    return {k: x for k, x in flow.items() if x}


def _size() -> Column:
    """Bytes of a row: its text and a line end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _write(placed: DataFrame, path: str) -> None:
    """Write a folder for each shard and bucket. Spark splits large buckets among tasks and joins small ones, by their bytes."""
    balanced = placed.hint("rebalance", F.col("shard"), F.col("bucket"))
    balanced.write.option("compression", "zstd").partitionBy("shard", "bucket").parquet(path)


def write_shards(docs: DataFrame, shard: Column, path: str) -> DataFrame:
    """Write ``docs`` (doc_id and text) as a sharded table and return it; ``shard`` says where each row goes."""
    placed = docs.select("doc_id", "text").withColumns(
        {
            "size": _size(),
            "shard": shard.cast("int"),
            "bucket": F.pmod(F.shiftright(F.xxhash64("text"), 20), F.lit(BUCKETS)).cast("int"),
            "block": F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int"),
        }
    )
    _write(placed, path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def plan_moves(blocks: list[tuple[int, int, int, int]], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int, int], int]:
    """New shards of the blocks (shard, bucket, block, bytes) that leave theirs.

    The blocks of a shard are laid end to end and cut at the flow's amounts, first
    what stays, so that whole buckets move where possible.
    """
    moves = {}
    for shard in {x[0] for x in blocks}:
        targets = sorted((j != shard, j, x) for (i, j), x in flow.items() if i == shard)
        end, passed, k = targets[0][2] if targets else 0, 0, 0
        for _, bucket, block, size in sorted(x for x in blocks if x[0] == shard):
            while passed + size / 2 > end and k + 1 < len(targets):
                k += 1
                end += targets[k][2]
            if targets and targets[k][1] != shard:
                moves[shard, bucket, block] = targets[k][1]
            passed += size
    return moves


def reshard(old: DataFrame, target: str, shares: Sequence[float]) -> DataFrame:
    """Even out a table of ``write_shards`` so that shard i holds ``shares[i]`` of the bytes, and return it.

    Buckets that lose a block are written anew under ``target``; the rest is read where
    it is. The table itself is left alone, so a failed run changes nothing. The plan is
    made from one number per block, ``BUCKETS * BLOCKS`` a shard at most.
    """
    spark = old.sparkSession
    blocks = [tuple(x) for x in old.groupBy("shard", "bucket", "block").agg(F.sum("size")).collect()]
    total = sum(x[3] for x in blocks)
    ends = [round(total * sum(shares[: i + 1]) / sum(shares)) for i in range(len(shares))]
    held = [sum(x[3] for x in blocks if x[0] == i) for i in range(max([len(shares) - 1, *(x[0] for x in blocks)]) + 1)]
    moves = plan_moves(blocks, cheapest_flow(held, [b - a for a, b in zip([0, *ends], ends)]))
    if not moves:
        return old

    plan = spark.createDataFrame([(*k, x) for k, x in moves.items()], "shard int, bucket int, block int, target int")
    affected = F.struct("shard", "bucket").isin([F.struct(F.lit(i), F.lit(j)) for i, j in sorted({x[:2] for x in moves})])
    rewritten = old.where(affected).join(F.broadcast(plan), ["shard", "bucket", "block"], "left").withColumn("shard", F.coalesce("target", "shard")).drop("target")
    _write(rewritten, target)
    return old.where(~affected).unionByName(spark.read.schema(old.schema).parquet(target))


def with_slots(table: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, block by block."""
    part = ["shard", "bucket", "block"]
    counts = table.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket", "block")) - F.col("n")
    number = F.row_number().over(Window.partitionBy(*part).orderBy("doc_id", "text_crc32"))
    return table.withColumn("number", number).join(counts.select(*part, before.alias("before")), part).withColumn("slot", F.col("before") + F.col("number") - 1)


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Documents in shards of nearly equal bytes: doc_id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    Texts first go where their hash points, so that equal texts share a shard; then
    the shards are evened out. A text whose copies weigh more than a shard is
    divided, and so may be one at the edge of what moves. Null texts have the size 1
    and the checksum of an empty text. Repeated rows keep a slot each.
    """
    folder = f"{run_folder(docs.sparkSession)}/{uuid.uuid4().hex}"
    old = write_shards(docs, F.pmod(F.xxhash64("text"), F.lit(shards)), f"{folder}/old")
    table = reshard(old, f"{folder}/new", [1] * shards)
    slots = with_slots(table.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "bucket", "block"))
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharded_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
