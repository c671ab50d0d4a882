"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.storage import storage_root


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as a table.

    Later steps read only the columns they need, and a lost executor never
    sends the work back to the raw text.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{storage_root(spark)}/camadas-corpus/{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def give_back_memory() -> None:
    """Return what this Python worker has freed to the system.

    Spark keeps workers for later stages; without this they hold on to the
    most that any earlier one took.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@contextmanager
def short_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Inside the block, texts go to Python functions about ``size`` bytes at a time.

    Spark counts rows by default, and 10,000 long texts take several times their
    size in buffers of the executor and its Python workers. The session's own
    limit holds again after the block, so what needs this one must run inside it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def order_hash(*columns: str | Column) -> Column:
    """A reproducible order without hot spots: non-negative 63-bit hash."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 63) - 1))


def row_hash(df: DataFrame) -> Column:
    """``order_hash`` of all columns that can be hashed (maps and variants cannot)."""
    return order_hash(*[df[f.name] for f in df.schema.fields if f.dataType.typeName() not in ("map", "variant")])


def with_running_total(
    df: DataFrame, group: list[str], order: str, value: str, into: str, bin_bits: int = 12, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``group``
    that come earlier by ``order`` (a column from ``order_hash``).

    The order is cut into 2^bin_bits ranges: range totals are summed first,
    then each range is summed by itself, so that no group meets in one task.
    """
    binned = df.withColumn("_bin", F.shiftright(F.col(order), 63 - bin_bits).cast("int"))
    totals = binned.groupBy(*group, "_bin").agg(F.sum(value).alias("_sum"))
    upto = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_bin").alias("_b"),
        F.coalesce(F.sum("_sum").over(upto), F.lit(0)).alias("_start"),
    )
    same = F.col("_bin") == F.col("_b")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*group, "_bin").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.join(starts, same)
        .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_bin", "_b", "_start", *[f"_g{i}" for i in range(len(group))])
    )


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when ``df`` is counted and found within ``rows``."""
    return F.broadcast(df) if df.count() <= rows else df


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stream_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches of a partition sorted by ``keys``.

    Holds one group at a time, and spares Spark's cost for each small group.
    """
    waiting: list[pd.DataFrame] = []
    current = None
    for batch in batches:
        changed = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        for start, end in zip(changed, [*changed[1:], len(batch)], strict=True):
            key = tuple(batch[k].iat[start] for k in keys)
            if key != current and waiting:
                yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
            current = key
            waiting.append(batch.iloc[start:end])
    if waiting:
        yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
