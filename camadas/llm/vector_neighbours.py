"""Near-duplicate vectors from a neighbour graph refined by NN-descent.

Every vector keeps a list of its nearest neighbours. In each round the vectors
are dealt anew into cells by random hyperplanes, and each one visits the cells
of its neighbours as well as its own; there it is compared with all that came,
its neighbours' neighbours among them, and better neighbours replace worse
ones. A list holds ``neighbours`` entries but grows, once these are all links,
by every further link, so dense groups are kept whole.

The rounds end when one adds no link. What they missed is judged by a second
graph that starts from other cells: the share of its links that were known
before estimates the recall. All links found so far are kept, and further
graphs follow until one brings hardly anything new. No step compares all
vectors with all others, so the cost grows with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import materialized, order_hash, stream_groups
from camadas.operators.graph import connected_components

#: Vectors that a cell should hold, about.
CELL = 300
#: Rows of a cell compared with the rest at a time.
ROWS = 256


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _compare(visits: DataFrame, neighbours: int, least: float) -> DataFrame:
    """visits(cell, node, vector) -> node, other, cosine within each cell.

    A link is named once, by its smaller end: a dense group has about the
    square of its size of them, all in one task.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in stream_groups(batches, ["cell"]):
            group = group.drop_duplicates("node")
            nodes, unit = group["node"].to_numpy(), _unit(group["vector"])
            k = min(neighbours, len(nodes) - 1)
            for start in range(0, len(nodes) if k > 0 else 0, ROWS):
                cosine = unit[start : start + ROWS] @ unit.T
                mine = np.arange(len(cosine))
                cosine[mine, start + mine] = -2
                floor = np.minimum(np.partition(cosine, -k, 1)[:, -k], least)
                named = (cosine < least) | (nodes[start + mine][:, None] < nodes)
                a, b = np.nonzero((cosine >= floor[:, None]) & (cosine > -2) & named)
                yield pd.DataFrame({"node": nodes[start + a], "other": nodes[b], "cosine": cosine[a, b]})

    dealt = visits.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInPandas(search, "node bigint, other bigint, cosine double")


def _both_ways(found: DataFrame, least: float) -> DataFrame:
    """found(node, other, cosine), links by their smaller end -> the same with links from either end."""
    as_is = F.struct("node", "other", "cosine")
    back = F.struct(F.col("other").alias("node"), F.col("node").alias("other"), "cosine")
    return found.select(F.inline(F.when(F.col("cosine") >= least, F.array(as_is, back)).otherwise(F.array(as_is))))


def _in_cells(nodes: DataFrame, seed: int) -> DataFrame:
    """nodes(node, family, vector, planes) -> node, cell."""

    @F.pandas_udf("bigint")
    def side(vector: pd.Series, planes: pd.Series) -> pd.Series:
        out = np.zeros(len(vector), np.int64)
        for size, rows in vector.groupby(vector.map(len)).groups.items():
            at = vector.index.get_indexer(rows)
            normal = np.random.default_rng([seed, size]).standard_normal((size, 32))
            bits = (_unit(vector.loc[rows]) @ normal > 0) & (np.arange(32) < planes.to_numpy()[at, None])
            out[at] = bits @ (1 << np.arange(32))
        return pd.Series(out)

    return nodes.select("node", F.xxhash64("family", side("vector", "planes")).alias("cell"))


def _recall(found: DataFrame, known: DataFrame) -> float:
    """The share of its links in ``found`` that a vector has in ``known``, on average."""
    held = known.select("node", "other", F.lit(1).alias("held"))
    share = found.join(held, ["node", "other"], "left").groupBy("node").agg((F.count("held") / F.count(F.lit(1))).alias("share"))
    return share.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _descend(nodes: DataFrame, seed: int, least: float, neighbours: int, rounds: int) -> DataFrame:
    """The links of one neighbour graph, refined until a round adds none."""
    graph, known = None, -1
    for turn in range(rounds):
        cells = _in_cells(nodes, seed * rounds + turn)
        visits = cells
        if graph is not None:
            places = cells.select(F.col("node").alias("other"), "cell")
            visits = cells.unionByName(graph.join(places, "other").select("node", "cell")).distinct()
        met = _compare(visits.join(nodes.select("node", "vector"), "node"), neighbours, least)
        if graph is not None:
            met = met.unionByName(graph.where((F.col("cosine") < least) | (F.col("node") < F.col("other"))))
        both = _both_ways(met.groupBy("node", "other").agg(F.max("cosine").alias("cosine")), least)
        nearest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "other"))
        graph = materialized(
            both.withColumn("nearest", nearest).where((F.col("nearest") <= neighbours) | (F.col("cosine") >= least)).drop("nearest")
        )
        before, known = known, graph.where(F.col("cosine") >= least).count()
        if known == before:
            break
    return graph.where(F.col("cosine") >= least).select("node", "other")


def near_duplicates(
    embeddings: DataFrame, least: float = 0.98, neighbours: int = 12, rounds: int = 8, recall: float = 0.999, graphs: int = 6
) -> DataFrame:
    """embeddings(vec_id, embedding, label) -> vec_id, n_links, component_id, kept.

    Vectors of one label (and length) are linked when their cosine is at least
    ``least``. n_links: other rows linked directly. component_id: the smallest
    vec_id that links reach. kept: whether that is the row itself. A vector
    that is null, empty, zero or has null or non-finite components, or whose
    label is null, is linked with nothing. Equal vectors are always linked; a
    row without vec_id counts as a link but names no component. A graph takes up
    to ``rounds`` rounds. At least two are built, until the links of the last
    were already known to the share ``recall``, on average over vectors; more
    than ``graphs`` of them fail the job. Other columns are ignored.
    """
    value = F.col("embedding")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False)
    )
    rows = materialized(embeddings.select(
        "vec_id", F.xxhash64("label", F.size("embedding")).alias("family"),
        F.when(usable, order_hash("label", "embedding")).alias("node"), F.col("embedding").alias("vector"),
    ))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("family").alias("family"), F.first("vector").alias("vector"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"),
    )
    sizes = distinct.groupBy(F.col("family").alias("_f")).agg(F.ceil(F.greatest(F.log2(F.count(F.lit(1)) / CELL), F.lit(0))).alias("planes"))
    nodes = materialized(distinct.join(sizes, F.col("family") == F.col("_f")).drop("_f"))
    links = _descend(nodes, 0, least, neighbours, rounds)
    for seed in range(1, graphs):
        found = _descend(nodes, seed, least, neighbours, rounds)
        share = _recall(found, links)
        links = materialized(links.unionByName(found).distinct())
        if share >= recall:
            break
    else:
        raise RuntimeError(f"after {graphs} neighbour graphs only {share:.4f} of a vector's links were known before the last")
    counts = links.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("linked"))
    labels = connected_components(nodes.select("node"), links.where("node < other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    names = labels.join(nodes, "node").groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = nodes.join(labels, "node").join(names, "component").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
