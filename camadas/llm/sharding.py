"""Cut a corpus into shards whose largest one is as small as possible.

Documents with equal text form one atomic group. Groups keep a fixed order
and every shard takes a run of consecutive groups. The smallest feasible shard
capacity is found by search: a capacity is feasible when filling shards
greedily reaches the end of the corpus in time.

Greedy filling needs, for a shard that begins at byte s, the last group end
not beyond s + capacity. One aggregation over the table of group ends answers
that for many capacities at once, so each pass over it narrows the search by
that many times, whatever the number of groups; the driver only holds the
capacities on trial.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import materialized, order_hash, with_running_total


#: Capacities that one pass over the group ends tries.
TRIES = 64


def _fill(ends: DataFrame, total: int, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, the byte at which each greedily filled shard ends.

    The limits travel as one broadcast row, not as constants, so that Spark
    compiles the aggregation once for the whole search. Spark reads an Arrow
    table by itself; a list of rows would first go through Python workers.
    """
    names = [f"limit{i}" for i in range(TRIES)]
    cuts = [[0] for _ in capacities]
    for _ in range(shards - 1):
        limits = [c[-1] + capacity for c, capacity in zip(cuts, capacities, strict=True)]
        row = ends.sparkSession.createDataFrame(pa.table({n: [v] for n, v in zip(names, (limits + [0] * TRIES)[:TRIES], strict=True)}))
        reached = ends.crossJoin(F.broadcast(row)).selectExpr(*[f"max(if(end <= {n}, end, null))" for n in names]).first()
        for c, end in zip(cuts, reached, strict=False):
            c.append(max(c[-1], end or 0))
    return [[*c[1:], total if total - c[-1] <= capacity else c[-1]] for c, capacity in zip(cuts, capacities, strict=True)]


def smallest_capacity(ends: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """The ends of the shards under the smallest feasible capacity.

    ends(end): running byte totals up to and with each group.
    """
    low, high = max(largest, -(-total // shards)), max(largest, -(-total // shards)) + largest
    cuts: list[int] = []
    while low <= high:
        step = max(1, -(-(high - low + 1) // TRIES))
        trial = sorted({min(high, low + step * i) for i in range(TRIES)})
        filled = _fill(ends, total, trial, shards)
        first = next((i for i, c in enumerate(filled) if c[-1] >= total), None)
        if first is None:
            break
        cuts, high = filled[first], trial[first] - 1
        if first:
            low = trial[first - 1] + 1
    return cuts


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """documents(doc_id, text) -> doc_id, size, text_crc32, shard, slot.

    size: UTF-8 bytes of the text plus 1 (null: 1). shard: 0 to shards - 1;
    equal texts, and all null texts, share one. slot: place in the shard,
    without gaps from 0. No other cut of the same group order has a smaller
    largest shard. Other columns are ignored; an empty table gives no rows.
    """
    docs = materialized(documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        order_hash("text").alias("_group"),
    ))
    groups = docs.groupBy("_group").agg(F.sum("size").alias("bytes"))
    ends = materialized(
        with_running_total(groups, [], "_group", "bytes", "start")
        .select("_group", "bytes", (F.col("start") + F.col("bytes")).alias("end"))
    )
    total, largest = ends.agg(F.sum("bytes"), F.max("bytes")).first()
    cuts = smallest_capacity(ends, total, largest, shards) if total else []
    shard = F.lit(shards - 1)
    for i in reversed(range(len(cuts) - 1)):
        shard = F.when(F.col("end") <= cuts[i], i).otherwise(shard)
    placed = docs.join(ends.select(F.col("_group").alias("_g"), shard.alias("shard")), F.col("_group") == F.col("_g"))
    return _numbered(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Add slot, counting the rows of each shard in an order that spreads copies."""
    rows = placed.withColumn("_one", F.lit(1)).withColumn("_order", order_hash("doc_id", F.lit("slot")))
    return with_running_total(rows, ["shard"], "_order", "_one", "slot", ties=("doc_id", "_group"))
