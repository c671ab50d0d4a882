"""Chains of parent links (manager, referrer) as iterative DataFrame joins.

Each node has at most one parent. ``chain_depth`` finds every node's
distance to the top of its chain by pointer jumping: each round a pending
node jumps to its pointer's pointer, so a chain of length L resolves in
about log2(L) rounds; nodes still pending after log2(n) + 2 rounds lead into
a cycle. ``descendant_counts`` counts, for every node, the distinct nodes
whose chain passes through it, by growing (node, ancestor) pairs one link
per round until no new pair appears, which also ends on cycles.

Every round is checkpointed to the shared checkpoint folder, which cuts the
lineage so a lost executor recomputes one round, not the whole loop. The
only values the driver reads are row counts that decide when to stop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_depth(edges: DataFrame) -> DataFrame:
    """edges(node, parent) -> (node, depth, top); NULLs for cyclic chains."""
    state = edges.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    n = state.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 2
    for _ in range(rounds):
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        target = state.select(
            F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"), F.col("done").alias("t_done"),
        )
        jumped = pending.join(target, pending["ptr"] == target["t_node"]).select(
            "node",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        state = state.where("done").unionByName(jumped).checkpoint()
    return state.select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
    )


def descendant_counts(edges: DataFrame) -> DataFrame:
    """edges(node, parent) -> (node, direct, total).

    direct: nodes whose parent is this node. total: distinct other nodes
    whose chain of parents reaches this node.
    """
    links = edges.where(F.col("parent").isNotNull()).select("node", "parent")
    pairs = links.select(F.col("node").alias("x"), F.col("parent").alias("a")).distinct().checkpoint()
    frontier = pairs
    while not frontier.isEmpty():
        step = frontier.join(links, frontier["a"] == links["node"]).select("x", F.col("parent").alias("a")).distinct()
        new = step.join(pairs, ["x", "a"], "left_anti").checkpoint()
        pairs = pairs.unionByName(new).checkpoint()
        frontier = new
    total = pairs.where(F.col("x") != F.col("a")).groupBy("a").agg(F.count_distinct("x").alias("total"))
    direct = links.groupBy("parent").agg(F.count(F.lit(1)).alias("direct"))
    return (
        edges.select("node")
        .join(direct, edges["node"] == direct["parent"], "left")
        .join(total, edges["node"] == total["a"], "left")
        .select(
            "node",
            F.coalesce("direct", F.lit(0).cast("bigint")).alias("direct"),
            F.coalesce("total", F.lit(0).cast("bigint")).alias("total"),
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes(node), edges(src, dst) -> (node, component), the component
    being the smallest node it is connected to.

    Stars are contracted: a round links every larger neighbour of a node, and
    then the node itself, to the smallest node next to it. Rounds end when each
    node hangs on one that hangs on none; their number grows with the logarithm
    of the graph's size, however long its chains are.
    """
    links = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
    links = links.where(F.col("node") != F.col("to")).distinct().checkpoint()
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy(F.col("node").alias("_node")).agg(F.min("to").alias("_least"))
        larger = both.join(least, both["node"] == least["_node"]).where(F.col("to") > F.col("node")).select(
            F.col("to").alias("node"), F.least("node", "_least").alias("to")
        ).distinct()
        least = larger.groupBy(F.col("node").alias("_node")).agg(F.min("to").alias("_least"))
        ends = F.explode(F.array("node", "to")).alias("node")
        links = larger.join(least, larger["node"] == least["_node"]).select(ends, F.col("_least").alias("to"))
        links = links.where(F.col("node") != F.col("to")).distinct().checkpoint()
    return nodes.join(links.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("to", "node").alias("component")
    )


def _all_stars(links: DataFrame) -> bool:
    """Each node has one link, to a node that has none."""
    centres = links.select(F.col("to").alias("_to")).distinct()
    return (
        links.join(centres, F.col("node") == F.col("_to"), "left_semi").isEmpty()
        and links.groupBy("node").count().where(F.col("count") > 1).isEmpty()
    )
