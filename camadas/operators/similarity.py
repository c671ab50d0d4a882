"""Near-duplicate pairs by edit distance, without comparing all pairs.

Pigeonhole filter: split a key of length L into ``k + 1`` contiguous
segments. If ``levenshtein(s, t) <= k``, the ``k`` edits touch at most ``k``
segments of ``s``, so at least one segment of ``s`` appears unchanged in
``t``, shifted by at most ``k`` positions. Each row therefore emits its
``k + 1`` segments (the index side) and, for every length ``L`` within ``k``
of its own, the substrings at those segment positions (the probe side).
Shifts are bounded position-aware as in Pass-Join (Li et al., VLDB 2011):
for segment ``i`` and length difference ``d``, only shifts in
``[max(-i, d - (k - i)), min(i, d + (k - i))]`` can hold the match. An equi-join on (block, L, segment number, text)
yields every pair within distance ``k`` plus some false candidates, which
the exact ``levenshtein`` check removes. Rows of one block are never paired
blindly, so a large block costs only the pairs that share a segment.

Both sides are shuffled and merged: Spark estimates them by the size of the
keys, before each became dozens of rows, and would broadcast tables that the
driver's memory cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(length: Column, k: int) -> Column:
    """Array of (seg, start, len) for a key of ``length`` (1-based starts).

    The first ``k + 1 - L mod (k + 1)`` segments have floor(L / (k + 1))
    characters, the rest one more.
    """
    parts = k + 1
    base = F.floor(length / F.lit(parts)).cast("int")
    n_short = F.lit(parts) - F.pmod(length, F.lit(parts))
    segs = []
    start = F.lit(1)
    for i in range(parts):
        seg_len = F.when(F.lit(i) < n_short, base).otherwise(base + F.lit(1))
        segs.append(F.struct(F.lit(i).alias("seg"), start.alias("start"), seg_len.alias("len")))
        start = start + seg_len
    return F.array(*segs)


def similar_pairs(df: DataFrame, id_col: str, key_col: str, block_col: str, k: int = 2) -> DataFrame:
    """Pairs (id_a < id_b) in the same block whose keys are within ``k`` edits.

    Columns: id_a, id_b, distance. Rows with a NULL key or block are skipped.
    """
    base = df.select(
        F.col(id_col).alias("_id"), F.col(key_col).alias("_key"), F.col(block_col).alias("_block")
    ).where(F.col("_key").isNotNull() & F.col("_block").isNotNull())
    base = base.withColumn("_len", F.length("_key")).checkpoint()

    index = base.select("_id", "_key", "_block", "_len", F.explode(_segments(F.col("_len"), k)).alias("s")).select(
        F.col("_id").alias("id_s"),
        F.col("_key").alias("key_s"),
        "_block",
        F.col("_len").alias("len_s"),
        F.col("s.seg").alias("seg"),
        F.expr("substring(_key, s.start, s.len)").alias("text"),
    )

    shifts = F.array(*[F.lit(d) for d in range(-k, k + 1)])
    lengths = F.array(*[F.lit(d) for d in range(-k, k + 1)])
    seg = F.col("s.seg")
    delta = F.col("_len") - F.col("len_s")
    probe = (
        base.select("_id", "_key", "_block", "_len", F.explode(lengths).alias("dl"))
        .withColumn("len_s", F.col("_len") + F.col("dl"))
        .where(F.col("len_s") >= 0)
        .select("_id", "_key", "_block", "_len", "len_s", F.explode(_segments(F.col("len_s"), k)).alias("s"))
        .select("_id", "_key", "_block", "_len", "len_s", "s", F.explode(shifts).alias("shift"))
        .where(
            (F.col("shift") >= F.greatest(-seg, delta - (F.lit(k) - seg)))
            & (F.col("shift") <= F.least(seg, delta + (F.lit(k) - seg)))
        )
        .withColumn("pos", F.col("s.start") + F.col("shift"))
        .where((F.col("pos") >= 1) & (F.col("pos") + F.col("s.len") - 1 <= F.length("_key")))
        .select(
            F.col("_id").alias("id_t"),
            F.col("_key").alias("key_t"),
            "_block",
            "len_s",
            F.col("s.seg").alias("seg"),
            F.expr("substring(_key, pos, s.len)").alias("text"),
        )
    )
    scored = (
        index.hint("merge").join(probe, ["_block", "len_s", "seg", "text"])
        .where(F.col("id_s") < F.col("id_t"))
        .select(
            F.col("id_s").alias("id_a"),
            F.col("id_t").alias("id_b"),
            F.levenshtein("key_s", "key_t", k).alias("distance"),
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )
    return scored.select("id_a", "id_b", F.col("distance").cast("int"))
