"""Upserts into current-state tables and type-2 history.

``merge_latest`` folds new deliveries into a current table keyed by id: for
every key the row with the greatest ordering column wins, whatever order rows
arrive in. Latest-wins is associative and idempotent, so merging batches one
at a time, several at once, or the same batch twice all give the same table;
that is what makes reruns and resumes safe. Each merge writes a new table
version and swaps it in, which also cuts the lineage between batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camadas.operators.dedup import latest_per_key
from camadas.operators.deltas import DeltaTable
from camadas.storage import read_table, replace_bucketed_table, replace_table, table_kind


def state_suffix(data_dir: str) -> str:
    """A short stable tag naming the state kept for one input dataset."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def merge_latest(
    updates: DataFrame,
    table: str,
    keys: list[str],
    order_by: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``table`` (created when absent); returns it.

    The current table is kept bucketed by the keys, so the merge is a full
    outer join in which only the (deduplicated) updates are shuffled; the
    large current side is read bucket by bucket in place. Per key the row
    greatest in (order_by, other columns) wins, the same total order that
    :func:`latest_per_key` uses, so merging in any grouping of batches gives
    one answer. ``buckets`` defaults to ``spark.sql.shuffle.partitions``, the
    partition count the cluster is tuned for, so the updates are shuffled
    straight into the table's buckets; a table keeps its bucket count once
    created.
    """
    spark = updates.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if table_kind(spark, table) != "table":
        return replace_bucketed_table(latest_per_key(updates, keys, order_by), table, keys, buckets)
    current = read_table(spark, table)
    columns = current.columns
    upd = latest_per_key(updates.select(*columns), keys, order_by)
    rank = [order_by] + [c for c in columns if c not in keys and c != order_by]
    cur_rank = F.struct(*[current[c] for c in rank])
    upd_rank = F.struct(*[upd[c] for c in rank])
    joined = current.join(upd, [current[k] == upd[k] for k in keys], "full_outer")
    take_update = current[keys[0]].isNull() | (upd[keys[0]].isNotNull() & (upd_rank > cur_rank))
    merged = joined.select(*[
        (F.coalesce(current[c], upd[c]) if c in keys else F.when(take_update, upd[c]).otherwise(current[c])).alias(c)
        for c in columns
    ])
    return replace_bucketed_table(merged, table, keys, buckets)


def merge_batches(
    source: DataFrame,
    table: str,
    batch_col: str,
    keys: list[str],
    order_by: str,
    columns: list[str],
    quarantine_table: str,
    batches_per_commit: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge the load batches that ``table`` lacks, in ascending order.

    The table is a :class:`DeltaTable`: a merge writes the batches' own rows
    and nothing else. Every batch is kept by itself, so delivering all pending
    ones in one commit gives what one commit each gives; ``batches_per_commit``
    sets how many share one, and ``stop_after`` stops after that many commits.
    A stopped run resumes at the next batch. Rows with a NULL key are set aside
    in ``quarantine_table``.
    """
    target = DeltaTable(source.sparkSession, table, tuple(keys), (order_by,), quarantine_table)
    rows = source.select(*dict.fromkeys([*columns, batch_col]))
    target.create(source.select(*columns))
    merged = target.batches()
    pending = sorted(r[0] for r in source.select(batch_col).distinct().collect() if str(r[0]) not in merged)
    step = batches_per_commit or max(len(pending), 1)
    for start in range(0, len(pending), step)[:stop_after]:
        chunk = rows.where(F.col(batch_col).isin(pending[start:start + step]))
        target.merge(chunk, F.col(batch_col))
    return target.current()


def scd2_versions(rows: DataFrame, key: str, ts: str, tracked: list[str]) -> DataFrame:
    """Type-2 versions: one row per key and run of identical tracked state.

    A version starts at each row whose tracked state differs (NULL-safe) from
    the previous row's by ``ts``; valid_to is the next version's valid_from.
    Columns: key, valid_from, valid_to, is_current, tracked columns.
    """
    state = F.struct(*[F.col(c) for c in tracked])
    order = Window.partitionBy(key).orderBy(F.col(ts), *[F.col(c).asc_nulls_first() for c in tracked])
    marked = rows.select(key, ts, *tracked).distinct().withColumn("_state", state)
    starts = marked.withColumn("_prev", F.lag("_state").over(order)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_state"))
    )
    return starts.select(
        key,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(order).alias("valid_to"),
        *tracked,
    ).withColumn("is_current", F.col("valid_to").isNull())


def scd2_merge(rows: DataFrame, table: str, key: str, ts: str, tracked: list[str]) -> DataFrame:
    """Fold new rows into a kept history table; a rerun adds no versions."""
    spark = rows.sparkSession
    new_rows = rows.select(key, ts, *tracked)
    if table_kind(spark, table) == "table":
        old = read_table(spark, table).select(key, F.col("valid_from").alias(ts), *tracked)
        new_rows = old.unionByName(new_rows)
    versions = scd2_versions(new_rows, key, ts, tracked)
    return replace_table(versions.select(key, "valid_from", "valid_to", "is_current", *tracked), table)
