"""Bronze tables: one Parquet dataset per source under a data folder.

``read_source`` reads a table straight from its Parquet path (filters and
column pruning reach the scan). ``register_source`` declares the same path as
an external catalog table ``bronze.<name>`` so that persistent silver views
can refer to it; registering is metadata only and copies no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from camadas.storage import ensure_database, quote, table_location


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read bronze table ``name`` from ``data_dir``."""
    return spark.read.parquet(source_path(data_dir, name))


def register_source(spark: SparkSession, data_dir: str, name: str, database: str = "bronze") -> str:
    """Declare ``data_dir/name.parquet`` as the catalog table ``database.name``.

    An existing entry is re-pointed when its location differs, declared again
    when the files' columns differ, and always refreshed, so files that landed
    since the last read are seen. Returns the qualified table name.
    """
    ensure_database(spark, database)
    table = f"{database}.{name}"
    path = source_path(data_dir, name)
    if spark.catalog.tableExists(table):
        spark.sql(f"REFRESH TABLE {quote(table)}")
        if spark.table(table).schema.simpleString() != spark.read.parquet(path).schema.simpleString():
            spark.sql(f"DROP TABLE {quote(table)}")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {quote(table)} USING parquet LOCATION '{path}'")
        return table
    loc = table_location(spark, table) or ""
    if loc.replace("file:", "").rstrip("/") != path.replace("file:", "").rstrip("/"):
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quote(table)}")
    return table


def source_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a declared source table; an undeclared one is an error."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"source {table} is not declared; register it first")
    return spark.table(table)


def model_scan(spark: SparkSession, relation: str) -> DataFrame:
    """Read a published view or table by its ``layer.alias`` name."""
    if not spark.catalog.tableExists(relation):
        raise ValueError(f"relation {relation} has not been built")
    return spark.table(relation)
