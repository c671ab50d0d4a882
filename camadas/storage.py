"""Where the warehouse keeps what it writes, and how tables are swapped.

Everything the library writes lives under the shared folder the cluster names
in ``spark.checkpoint.dir``, so that every executor sees the same files and a
lost executor never takes data with it. Tables are versioned folders: a new
version is written in full first, then the catalog entry is pointed at it in
one metadata step. A failed write therefore never touches the readable table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting first and then the context's checkpoint
    folder. When neither is set, a local-mode session (one machine, as in
    tests) gets a scratch checkpoint folder; on a cluster the job refuses to
    run, since a machine-local folder would lose data with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="camadas-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/camadas-warehouse"


def quote(name: str) -> str:
    """Backtick-quote a possibly qualified identifier (``db.table``)."""
    return ".".join(f"`{part}`" for part in name.split("."))


def split_name(table: str) -> tuple[str, str]:
    if "." not in table:
        raise ValueError(f"table name must be qualified as database.table: {table}")
    db, name = table.split(".", 1)
    return db, name


def ensure_database(spark: SparkSession, db: str) -> None:
    """Create a database whose folder lies under the shared warehouse root."""
    if spark.catalog.databaseExists(db):
        return
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(db)} "
        f"LOCATION '{warehouse_root(spark)}/{db}.db'"
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_kind(spark: SparkSession, table: str) -> str | None:
    """'view', 'table' or None when the relation does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    db, name = split_name(table)
    for t in spark.catalog.listTables(db):
        if t.name == name:
            return "view" if t.tableType == "VIEW" else "table"
    return "table"


def new_version_path(spark: SparkSession, table: str) -> str:
    db, name = split_name(table)
    return f"{warehouse_root(spark)}/{db}.db/{name}/v-{uuid.uuid4().hex}"


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def point_table_at(spark: SparkSession, table: str, path: str, schema_ddl: str) -> None:
    """Make ``table`` read the Parquet folder at ``path``.

    Creates the catalog entry when absent. When present with the same schema,
    the swap is one ``ALTER TABLE … SET LOCATION``; a schema change replaces
    the entry. Data folders are external, so dropping an entry deletes nothing.
    """
    db, _ = split_name(table)
    ensure_database(spark, db)
    kind = table_kind(spark, table)
    if kind == "view":
        spark.sql(f"DROP VIEW {quote(table)}")
        kind = None
    if kind is not None:
        current = spark.table(table).schema
        if current.simpleString() == _schema_from_ddl(spark, schema_ddl).simpleString():
            spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {quote(table)}")
            return
        # The new entry exists before the old one goes: a schema the catalog refuses changes nothing.
        fresh = f"{table}__{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {quote(fresh)} ({schema_ddl}) USING parquet LOCATION '{path}'")
        spark.sql(f"DROP TABLE {quote(table)}")
        spark.sql(f"ALTER TABLE {quote(fresh)} RENAME TO {quote(table)}")
        return
    spark.sql(
        f"CREATE TABLE {quote(table)} ({schema_ddl}) USING parquet LOCATION '{path}'"
    )


def _schema_from_ddl(spark: SparkSession, ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
    )


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` in full to a fresh version folder and return its path."""
    path = new_version_path(df.sparkSession, table)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Atomically replace ``table`` with the rows and schema of ``df``.

    The new version is written completely before the catalog entry moves, so
    any failure while computing ``df`` (a contract breach, a ``raise_error``
    guard, a lost job) leaves the previous table readable and unchanged.
    Returns the published table.
    """
    spark = df.sparkSession
    path = write_version(df, table)
    point_table_at(spark, table, path, schema_ddl(df))
    return spark.table(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table`` after dropping any relation this session cached for it.

    A stream's batches run in a cloned session, so the catalog pointer may
    have moved since this session last read the table.
    """
    spark.sql(f"REFRESH TABLE {quote(table)}")
    return spark.table(table)


def split_publish(df: DataFrame, flag: str, tables: dict[bool, tuple[str, list[str]]]) -> None:
    """Write ``df`` once, partitioned by boolean ``flag``, and publish each
    side as its own table: ``tables[value] = (table, columns)``.

    One job computes and writes both sides, so an expensive input is read
    and checked once. A side with no rows still gets an empty table.
    """
    spark = df.sparkSession
    path = write_version(df, next(iter(tables.values()))[0], partition_by=[flag])
    for value, (table, columns) in tables.items():
        part = f"{path}/{flag}={str(value).lower()}"
        schema = df.select(*columns).schema
        try:
            spark.read.parquet(part).schema
        except Exception:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(part)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        point_table_at(spark, table, part, ddl)


def replace_bucketed_table(df: DataFrame, table: str, keys: list[str], buckets: int) -> DataFrame:
    """Atomically replace ``table`` with ``df`` stored bucketed and sorted by
    ``keys``, so later joins on the keys read it without a shuffle.

    The files are written in full under a fresh version folder (through a
    short-lived catalog entry, since Spark writes bucketed files only via a
    table), then the table's location moves to them.
    """
    spark = df.sparkSession
    db, _ = split_name(table)
    ensure_database(spark, db)
    path = new_version_path(spark, table)
    staging = f"{table}__staged_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE {quote(staging)}")
    kind = table_kind(spark, table)
    if kind == "table" and spark.table(table).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quote(table)}")
    else:
        if kind == "view":
            spark.sql(f"DROP VIEW {quote(table)}")
        elif kind == "table":
            spark.sql(f"DROP TABLE {quote(table)}")
        key_list = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {quote(table)} ({schema_ddl(df)}) USING parquet "
            f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(table)
