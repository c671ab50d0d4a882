"""Join documents whose shingle sets overlap, and group what is connected.

Two sets can only be similar enough when they agree in at least one of many
parts, so each distinct set is routed by the hashes of its parts, and only
sets that share a part meet. Where they meet, a T-occurrence search finds the
partners of each set from inverted lists of shingles: the short lists are
merged by counting, the few long ones are probed by binary search for the
candidates that can still reach the required overlap (DivideSkip).

Sets already known to be connected are not compared again, and a large meeting
is dealt out in chunks, so a group of many copies costs no square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import broadcast_if_small, give_back_memory, materialized, order_hash, stream_groups
from camadas.llm.shingles import mixed, shingle_sets
from camadas.operators.graph import connected_components

#: Shingles that meet in one task, about; a larger meeting is dealt out in chunks.
CHUNK = 2_000_000
#: About so many sets of a large meeting go to all its chunks and tie them together.
COMMON = 100
#: Texts taken out of an Arrow batch at a time.
TEXTS = 256
#: Ratio between the bounds of neighbouring size bands.
BAND = 1.6


def _bands(percent: int, n: int) -> Iterator[tuple[int, int]]:
    """(band, upper bound) of every size that the smaller of two similar sets
    may have when one of them has ``n`` shingles."""
    least, k, high = -(-n * percent // 100), 0, 8
    while True:
        if high >= least:
            yield k, high
        if high >= n:
            return
        k, high = k + 1, int(high * BAND) + 1


def part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two sets with Jaccard >= ``percent`` % share one.

    Such sets differ in at most d = (100 - percent) / percent of the smaller
    one's size, so of d + 1 + spare parts by hash range spare + 1 are equal. In
    the rare case that these are all empty, both sets have more than ``spare``
    empty parts; such sets also share one of their smallest shingles.
    """
    n, out = len(shingles), []
    if not n:
        return shingles
    for band, high in _bands(percent, n):
        differ = (100 - percent) * high // percent
        spare = 2 + differ // 8 if differ else 0
        parts = differ + 1 + spare
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sums = np.add.reduceat(mixed(shingles), begins)
        out.append(mixed(sums + part[begins] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
        if parts - len(begins) > spare:
            out.append(mixed(shingles[: n - -(-n * percent // 100) + 1] + np.uint64(band)))
    return np.concatenate(out)


def divide_skip(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) with Jaccard >= ``percent`` % that connect all sets which
    such links connect; links inside a connected group are left out."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    tokens, rank = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.sort(rank.astype(np.int64) * m + owner)
    lists = np.searchsorted(postings, np.arange(len(tokens) + 1) * m)
    label, links = np.arange(m), []
    for q, own in enumerate(np.split(rank, np.cumsum(sizes)[:-1])):
        if (label == label[0]).all():
            break
        required = -(-len(own) * percent // 100)
        length = lists[own + 1] - lists[own]
        by_length = own[np.argsort(length, kind="stable")]
        n_long = min(required - 1, int(required / (0.01 * np.log2(length.max() + 1) + 1)))
        short, long = by_length[: len(own) - n_long], by_length[len(own) - n_long :]
        spans = lists[short + 1] - lists[short]
        at = np.repeat(lists[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        common = np.bincount(postings[at] % m, minlength=m)
        candidates = np.flatnonzero((common >= required - n_long) & (label != label[q]))
        if not len(candidates):
            continue
        probe = (long[:, None].astype(np.int64) * m + candidates).ravel()
        found = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
        both = common[candidates] + (postings[found] == probe).reshape(len(long), len(candidates)).sum(0)
        for j in candidates[100 * both >= percent * (sizes[candidates] + len(own) - both)].tolist():
            if label[j] != label[q]:
                links.append((q, j))
                label[label == label[j]] = label[q]
    return links


def _each_set(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text; a few texts at a time leave the Arrow batch."""
    for at in range(0, len(texts), TEXTS):
        yield from shingle_sets(texts.slice(at, TEXTS).to_pylist(), words)
    give_back_memory()


def _links(met: DataFrame, words: int, percent: int) -> DataFrame:
    """met(hub, chunk, node, text) -> src, dst: links among the nodes of each chunk."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in stream_groups(batches, ["hub", "chunk"]):
            group = group.drop_duplicates("node")
            if len(group) > 1:
                nodes = group["node"].to_numpy()
                pairs = np.array(divide_skip(shingle_sets(group["text"].tolist(), words), percent), int).reshape(-1, 2)
                yield pd.DataFrame({"src": nodes[pairs[:, 0]], "dst": nodes[pairs[:, 1]]})
        give_back_memory()

    dealt = met.repartition("hub", "chunk").sortWithinPartitions("hub", "chunk")
    return dealt.mapInPandas(search, "src bigint, dst bigint")


def overlap_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """documents(doc_id, text) -> doc_id, n_shingles, component_id, group_key, row_key.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` %. component_id is the smallest
    doc_id that links reach, the document's own included. A null or wordless
    text has an empty set and is linked with nothing; a text of fewer words is
    one shingle. Equal sets are always linked. A row without doc_id counts in
    its group, which is then named by the others. group_key tells groups apart
    even without ids (null for empty sets); row_key is the hash of the row's
    doc_id and text. Other columns are ignored.
    """

    @F.arrow_udf("n bigint, node bigint")
    def measured(text: pa.Array) -> pa.Array:
        found = [(len(s), mixed(s).sum(dtype=np.uint64) if len(s) else 0) for s in _each_set(text, words)]
        n, whole = np.array(found, np.uint64).reshape(-1, 2).T
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(whole.astype(np.int64))], ["n", "node"])

    @F.arrow_udf("array<bigint>")
    def routed(text: pa.Array) -> pa.Array:
        return pa.array([part_hashes(s, percent).view(np.int64) for s in _each_set(text, words)], pa.list_(pa.int64()))

    docs = documents.select("doc_id", "text", order_hash("doc_id", "text").alias("row_key"))
    sets = materialized(docs.select("doc_id", "row_key", measured("text").alias("s")).select("doc_id", "row_key", "s.*"))
    nodes = materialized(sets.where("n > 0").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.max("n").alias("n"), F.min("doc_id").alias("smallest")
    ))
    # Only one text of each set is taken apart, and its parts are shuffled once.
    chosen = broadcast_if_small(nodes.select("node", F.col("row_key").alias("_key")))
    parts = (
        docs.join(chosen, F.col("row_key") == F.col("_key")).select("node", routed("text").alias("parts"))
        .select("node", F.explode("parts").alias("part"))
    )
    alike = Window.partitionBy("part")
    meetings = materialized(
        parts.select("node", F.min("node").over(alike).alias("hub"), F.max("node").over(alike).alias("top"))
        .where("hub < top").select("hub", "node").distinct()
        .join(nodes.select("node", "row_key", "n"), "node")
    )
    chunks = meetings.groupBy("hub").agg(F.count(F.lit(1)).alias("met"), F.ceil(F.sum("n") / CHUNK).alias("chunks"))
    everywhere = F.pmod(F.xxhash64("node", F.lit(1)), "met") < COMMON
    dealt = meetings.join(chunks, "hub").select(
        "hub", "node", "row_key", "chunks", F.when(
            everywhere, F.sequence(F.lit(0), F.col("chunks") - 1)
        ).otherwise(F.array(F.pmod(F.xxhash64("node"), "chunks"))).alias("places"),
    )
    texts = docs.select(F.col("row_key").alias("_key"), "text")

    def linked(places: DataFrame) -> DataFrame:
        met = places.select("hub", F.explode("places").alias("chunk"), "node", "row_key")
        with_text = met.join(texts, F.col("row_key") == F.col("_key")).select("hub", "chunk", "node", "text")
        return materialized(_links(with_text, words, percent))

    links = linked(dealt)
    labels = connected_components(nodes, links)
    rest = _unresolved(dealt, labels)
    if not rest.isEmpty():
        links = links.unionByName(linked(rest))
        labels = connected_components(nodes, links)
    names = labels.join(nodes, "node").groupBy("component").agg(F.min("smallest").alias("component_id"))
    resolved = labels.join(names, "component").select(F.col("node").alias("_node"), "component_id", F.col("component").alias("group_key"))
    return sets.join(resolved, (F.col("node") == F.col("_node")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "group_key", "row_key"
    )


def _unresolved(dealt: DataFrame, labels: DataFrame) -> DataFrame:
    """Of meetings in several chunks: all sets, those outside the meeting's
    largest group in every chunk, so that no pair stays uncompared. Empty for
    meetings that are already one group."""
    split = dealt.where("chunks > 1").join(labels, "node")
    sizes = split.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("hub").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
    open_ = split.join(largest.where("groups > 1"), "hub")
    return open_.select(
        "hub", "node", "row_key",
        F.when(F.col("component") == F.col("main"), F.col("places"))
        .otherwise(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("places"),
    )
