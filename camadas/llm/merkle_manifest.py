"""A manifest of hash trees over a table, and the versions that changed rows make.

The rows of each group are the leaves of a binary tree, and the roots of these
trees the leaves of a last one; its root stands for the whole table. Trees are
stored as aligned blocks of 1024 neighbouring nodes with all levels above
them, so that each block is built by itself and the next level of blocks
holds a thousandth of the nodes.

The tree is persistent: a changed row makes a new version of it, which copies
only the nodes from that row up to the root and shares all others with the
stored tree. Its copies are computed from the stored siblings, first those
within the row's block, then those of the blocks above.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import materialized

#: Levels within a block.
LEVELS = 10


def digest(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated ``parts``."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its
    text, or a dash where it is null, so that no two rows read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(rows: DataFrame) -> DataFrame:
    """rows(tree, key, hash, rest) -> tree, hash, rest, pos, n: the place of each
    row in its tree by key, nulls first, and the size of the tree.

    The table is sorted over ranges; each row's place is its place within the
    range plus the rows of earlier ranges, so a large tree is spread out.
    """
    order = ["key", "hash", "row"]
    numbered = materialized(rows.withColumn("row", F.monotonically_increasing_id()))
    dealt = materialized(numbered.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    whole = Window.partitionBy("tree")
    ranges = dealt.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("_tree"), F.col("range").alias("_range"), F.sum("rows").over(whole).alias("n"),
        (F.sum("rows").over(whole.orderBy("range")) - F.col("rows")).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range"))
    return dealt.withColumn("place", place).join(ranges, same).select(
        "tree", "hash", "rest", (F.col("before") + F.col("place")).alias("pos"), "n"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """nodes(tree, hash, rest, pos, n) -> one row per aligned block: its nodes
    and ``levels``, all hashes from these nodes up to the one on top."""
    block = F.shiftright("pos", LEVELS).alias("block")
    blocks = nodes.groupBy("tree", block).agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "hash", "rest"))).alias("nodes")
    )
    # A tree of one block ends at its root, all others go on above the block.
    height = F.least(F.lit(LEVELS), F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0))

    def above(row: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(row, 2 * i), F.coalesce(F.get(row, 2 * i + 1), F.lit(""))))

    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height)
    first = F.array(F.transform("nodes", lambda x: x["hash"]))
    grown = F.aggregate(steps, first, lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))
    return blocks.withColumn("levels", grown)


def _with_paths(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` to nodes(tree, hash, rest, pos, n), the siblings on the way up,
    with ``subroot`` and ``root``. ``finish`` adds them to trees of one node."""
    if nodes.where(F.col("n") > 1).isEmpty():
        return finish(nodes)
    blocks = materialized(_blocks(nodes))
    tops = blocks.select(
        "tree", F.get(F.element_at("levels", -1), F.lit(0)).alias("hash"), F.lit(None).cast("boolean").alias("rest"),
        F.col("block").alias("pos"), F.ceil(F.col("n") / (1 << LEVELS)).cast("bigint").alias("n"),
    )
    over = _with_paths(tops, finish).select(
        F.col("tree").alias("_tree"), F.col("pos").alias("_block"), F.col("path").alias("over"), "subroot", "root"
    )

    def with_path(node: Column, place: Column) -> Column:
        def sibling(level: Column) -> Column:
            own = F.call_function("shiftright", place, level)
            return F.struct(
                (own.bitwiseAND(1) == 1).alias("first"),
                F.get(F.get("levels", level), own.bitwiseXOR(F.lit(1))).alias("hash"),
            )

        levels = F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), F.lit(1), F.size("levels") - 1)
        return F.struct(node.alias("node"), F.concat(F.transform(levels, sibling), "over").alias("path"))

    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    return blocks.join(over, same).select(
        "tree", "n", "subroot", "root", F.explode(F.transform("nodes", with_path)).alias("x")
    ).select("tree", "x.node.hash", "x.node.rest", "x.node.pos", "n", "x.path", "subroot", "root")


def _table_tree(subroots: DataFrame) -> DataFrame:
    """Continue trees of one node in the tree over all of them."""
    nodes = _placed(subroots.select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree", "rest", "pos", "n").alias("rest")
    ))
    none = F.array().cast("array<struct<first: boolean, hash: string>>")
    ended = _with_paths(nodes, lambda one: one.withColumns({"path": none, "subroot": F.col("hash"), "root": F.col("hash")}))
    return ended.select("rest.*", "hash", "path", F.col("hash").alias("subroot"), "root")


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, changed: Column) -> DataFrame:
    """The manifest of ``rows``: one tree per ``group``, its leaves by ``order``.

    ``leaf`` is the digest of a row as it is, ``changed`` that of the row as
    found later. Returns for each row

    * ``group``, ``order`` and ``leaf``, the columns by their own names,
    * ``subroot``, the root of its group's tree, and ``root``, that of the table,
    * ``path``: from the leaf up, each step's sibling ``hash`` (null where the
      node is the last of an odd number) and whether it comes ``first``,
    * ``version``: the changed leaf and the copies of all nodes above it; the
      last one equals ``root`` exactly when the row is unchanged.

    Null groups and orders come first. Rows that share an order follow each
    other by leaf. Every row counts, repeated ones too; an empty table has no
    tree and gives no row. Other columns are ignored.
    """
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(order).alias("key"), leaf.alias("hash"),
        F.struct(F.col(order).alias("key"), changed.alias("changed")).alias("rest"),
    )
    found = _with_paths(_placed(leaves), _table_tree)

    def copied(version: Column, step: Column) -> Column:
        below, beside = F.element_at(version, -1), F.coalesce(step["hash"], F.lit(""))
        pair = F.when(step["first"], F.concat(beside, below)).otherwise(F.concat(below, beside))
        return F.concat(version, F.array(digest(pair)))

    version = F.aggregate("path", F.array("rest.changed"), copied)
    return found.select(
        F.col("tree").alias(group), F.col("rest.key").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "path",
        version.alias("version"),
    )


def proof_digest(path: str | Column = "path") -> Column:
    """One digest of all siblings on a path, to compare proofs by."""
    hashes = F.transform(path, lambda step: F.coalesce(step["hash"], F.lit("")))
    return F.sha2(F.array_join(hashes, "").cast("binary"), 256)
