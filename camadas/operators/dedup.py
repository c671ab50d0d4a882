"""Latest state per key.

``latest_per_key`` keeps, for every key, the row with the greatest ordering
column. It is a ``row_number() = 1`` window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task keeps one row per key,
so a hot key never ships more than one row per task. Rows tied on the
ordering column are broken by the other columns asked for, so the pick is
deterministic, exact copies collapse to one row and no other column is read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, columns: Collection[str] = ()) -> DataFrame:
    """One row per key without NULLs: the row with the greatest ``order_by``.

    Returns the keys, ``order_by`` and ``columns``; every column when none are named.
    """
    if columns:
        df = df.select(*[c for c in df.columns if c in {*keys, order_by, *columns}])
    df = df.dropna(subset=keys)
    tiebreak = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys and c != order_by]
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), *tiebreak)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
