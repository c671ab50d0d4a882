"""Tables from which rows can be erased without writing the rest anew.

An erasable table is partitioned and bucketed by the same hash of its key, so
each partition is one bucket and looking for keys moves the keys, not the rows.
Erasing some keys rewrites the partitions that hold them into new folders and
points the catalog there; all other partitions keep their files. The library
deletes no files of earlier runs: the log names the folders that are no longer
part of the table, for the storage's own clean-up to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.storage import ensure_database, new_version_path, quote, schema_ddl, split_name, table_kind

PARTITION = "_part"
LOG = "erased_at TIMESTAMP, table_name STRING, n_rows BIGINT, n_partitions BIGINT, old_folders ARRAY<STRING>"


def _part(key: str, parts: int) -> Column:
    """The bucket that Spark gives a key."""
    return F.pmod(F.hash(key), F.lit(parts)).cast("int")


def _write(df: DataFrame, table: str, key: str, parts: int) -> str:
    """Write rows in partitions and buckets to a new folder of ``table``; returns the folder.

    Spark writes buckets only through a catalog entry; this one goes at once and leaves the files.
    """
    path = new_version_path(df.sparkSession, table)
    staging = f"{table}__staged_{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(PARTITION).bucketBy(parts, key).option("path", path).format("parquet").saveAsTable(staging)
    df.sparkSession.sql(f"DROP TABLE {quote(staging)}")
    return path


def create_erasable(df: DataFrame, table: str, key: str, parts: int = 64) -> None:
    """Write ``df`` as the erasable table ``table``; an existing one stays."""
    spark = df.sparkSession
    ensure_database(spark, split_name(table)[0])
    if table_kind(spark, table) == "table":
        return
    path = _write(df.withColumn(PARTITION, _part(key, parts)).repartition(PARTITION), table, key, parts)
    spark.sql(
        f"CREATE TABLE {quote(table)} ({schema_ddl(df)}, {PARTITION} INT) USING parquet PARTITIONED BY ({PARTITION})"
        f" CLUSTERED BY ({quote(key)}) INTO {parts} BUCKETS LOCATION '{path}' TBLPROPERTIES ('erasable.parts' = '{parts}')"
    )
    spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")


def erase(spark: SparkSession, table: str, keys: DataFrame, key: str, log: str) -> int:
    """Remove every row of ``table`` whose ``key`` is among ``keys``; returns how many.

    Adds a line to the table ``log`` when there were any. Each partition moves
    by itself: a stopped run leaves some done, and the next one does the rest.
    """
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {quote(table)} ('erasable.parts')").first().value)
    # Dealt like the buckets and hashed there: a task holds the erased keys of its bucket and streams the rows past them.
    asked = keys.select(F.col(key).alias("_erased")).distinct().repartition(parts, "_erased").hint("shuffle_hash")
    rows = spark.table(table)
    hit = rows.join(asked, F.col(key) == F.col("_erased"), "left_semi").groupBy(PARTITION).count().collect()
    touched = {r[0]: r[1] for r in hit}
    if not touched:
        return 0
    kept = rows.where(F.col(PARTITION).isin(list(touched))).join(asked, F.col(key) == F.col("_erased"), "left_anti")
    path = _write(kept, table, key, parts)
    folders = []
    for part in touched:
        spec = f"PARTITION ({PARTITION}={part})"
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)} {spec}").collect()
        folders += [r.data_type for r in described if r.col_name == "Location"][:1]
        spark.sql(f"ALTER TABLE {quote(table)} {spec} SET LOCATION '{path}/{PARTITION}={part}'")
    spark.sql(f"REFRESH TABLE {quote(table)}")
    ensure_database(spark, split_name(log)[0])
    if table_kind(spark, log) != "table":
        spark.sql(f"CREATE TABLE {quote(log)} ({LOG}) USING parquet LOCATION '{new_version_path(spark, log)}'")
    total = sum(touched.values())
    spark.range(1).select(
        F.current_timestamp(), F.lit(table), F.lit(total).cast("bigint"), F.lit(len(touched)).cast("bigint"), F.array(*map(F.lit, folders))
    ).write.insertInto(log)
    return total
