"""Sinks: staged CSV, typed tables, full reloads, appends, views and
layer-routed publication.

Every table write goes through :func:`camadas.storage.replace_table` (write a
new version in full, then move the catalog pointer) or an append job commit,
so a failed load never empties or drops the previous table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from camadas.storage import (
    ensure_database,
    new_version_path,
    point_table_at,
    quote,
    replace_table,
    split_name,
    table_kind,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_stage_write(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder at ``path``, a new folder.

    Quotes are doubled, and leading and trailing spaces are kept. Each task
    writes its own file, so large stages stay parallel.
    :func:`csv_stage_replace` takes the place of an earlier stage.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def csv_stage_replace(df: DataFrame, table: str) -> DataFrame:
    """Stage ``df`` as headered CSV, in place of what ``table`` held before.

    The table reads every column as text. It moves to the new files once these
    are complete, so readers see the old stage or the new one, never a mix.
    """
    spark = df.sparkSession
    ensure_database(spark, split_name(table)[0])
    path = new_version_path(spark, table)
    csv_stage_write(df, path)
    columns = ", ".join(f"`{c}` STRING" for c in df.columns)
    options = ", ".join(f"'{k}' = '{v}'" for k, v in CSV_OPTIONS.items())
    if table_kind(spark, table) == "table" and spark.table(table).columns == df.columns:
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
        spark.sql(f"CREATE TABLE {quote(table)} ({columns}) USING csv OPTIONS ({options}) LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {quote(table)}")
    return spark.table(table)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = False) -> DataFrame:
    """Read a headered CSV folder; quoted line breaks stay inside values.

    Without a schema and without ``infer`` every column is text.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def create_table_if_absent(spark: SparkSession, table: str, columns: list[tuple[str, str]]) -> None:
    """Create an empty typed table; an existing table keeps its rows."""
    if table_kind(spark, table) == "table":
        return
    db, _ = split_name(table)
    ensure_database(spark, db)
    empty = spark.createDataFrame([], StructType.fromDDL(_ddl(columns)))
    path = new_version_path(spark, table)
    empty.write.mode("errorifexists").parquet(path)
    point_table_at(spark, table, path, _ddl(columns))


def conform_to_table(df: DataFrame, target: StructType) -> DataFrame:
    """Match ``df`` to a table schema by name, casting to the target types.

    Absent target columns become NULL; an input column the target lacks is an
    error. A value that cannot be cast fails the job rather than turning NULL.
    """
    names = {f.name.lower() for f in target.fields}
    unknown = [c for c in df.columns if c.lower() not in names]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(strict_cast(F.col(f"`{src}`"), f.dataType.simpleString(), f.name).alias(f.name))
    return df.select(*cols)


def strict_cast(c: Column, dtype: str, name: str) -> Column:
    """Cast ``c``; a non-NULL value that cannot be represented fails the job."""
    cast = c.try_cast(dtype)
    return F.when(
        c.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"value of {name} does not fit {dtype}: "), c.cast("string"))),
    ).otherwise(cast)


def truncate_reload(df: DataFrame, table: str) -> DataFrame:
    """Full refresh: replace every row, keeping the table's schema."""
    spark = df.sparkSession
    target = spark.table(table).schema
    return replace_table(conform_to_table(df, target), table)


def append_by_name(df: DataFrame, table: str) -> DataFrame:
    """Append rows matched by column name; absent target columns are NULL."""
    spark = df.sparkSession
    target = spark.table(table).schema
    conform_to_table(df, target).write.insertInto(table)
    spark.sql(f"REFRESH TABLE {quote(table)}")
    return spark.table(table)


def materialize_view(spark: SparkSession, name: str, query: str | DataFrame) -> DataFrame:
    """Publish a query as a view, so later source changes show through.

    SQL text over catalog tables becomes a persistent view; a DataFrame
    becomes a temporary view (Spark cannot persist a DataFrame plan).
    """
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
        return spark.table(name)
    db, _ = split_name(name)
    ensure_database(spark, db)
    if table_kind(spark, name) == "table":
        spark.sql(f"DROP TABLE {quote(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")
    return spark.table(name)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a table's rows and schema with a query result, atomically."""
    db, _ = split_name(name)
    ensure_database(df.sparkSession, db)
    return replace_table(df, name)


def route_database(
    resource_type: str,
    path: str,
    custom_schema: str | None,
    target_name: str,
    default_schema: str,
) -> tuple[str | None, int]:
    """The database a node publishes to, and the number of the rule applied.

    First match wins: 1 seed -> trimmed custom schema; 2 path has 'ouro';
    3 path has 'silver'; 4 path has 'gold'; 5 no custom schema -> default;
    6 prod target -> default_custom; 7 otherwise default. Path tests are
    case-sensitive substring tests.
    """
    if resource_type == "seed":
        return (custom_schema.strip() if custom_schema is not None else None), 1
    if "ouro" in path:
        return "ouro", 2
    if "silver" in path:
        return "silver", 3
    if "gold" in path:
        return "gold", 4
    if custom_schema is None:
        return default_schema, 5
    if target_name == "prod":
        return f"{default_schema}_{custom_schema.strip()}", 6
    return default_schema, 7


def routing_rule(resource_type: Column, path: Column, custom_schema: Column, target_name: Column) -> Column:
    """Column form of :func:`route_database`'s rule number."""
    return (
        F.when(resource_type == "seed", F.lit(1))
        .when(path.contains("ouro"), F.lit(2))
        .when(path.contains("silver"), F.lit(3))
        .when(path.contains("gold"), F.lit(4))
        .when(custom_schema.isNull(), F.lit(5))
        .when(target_name == "prod", F.lit(6))
        .otherwise(F.lit(7))
    )


def routing_database(rule: Column, custom_schema: Column, default_schema: Column) -> Column:
    trimmed = F.trim(custom_schema)
    return (
        F.when(rule == 1, trimmed)
        .when(rule == 2, F.lit("ouro"))
        .when(rule == 3, F.lit("silver"))
        .when(rule == 4, F.lit("gold"))
        .when(rule == 6, F.concat(default_schema, F.lit("_"), trimmed))
        .otherwise(default_schema)
    )


def layer_routed_publish(
    spark: SparkSession,
    query: str | DataFrame,
    alias: str,
    path: str,
    materialized: str,
    target_name: str = "dev",
    default_schema: str = "dw",
    custom_schema: str | None = None,
    resource_type: str = "model",
) -> str:
    """Publish under ``<routed database>.<alias>`` as a view or table."""
    db, _ = route_database(resource_type, path, custom_schema, target_name, default_schema)
    if db is None:
        raise ValueError(f"node {path} routes to no database")
    name = f"{db}.{alias}"
    ensure_database(spark, db)
    if materialized == "view":
        materialize_view(spark, name, query)
    else:
        df = spark.sql(query) if isinstance(query, str) else query
        materialize_table(df, name)
    return name


def typed_table_load(
    df: DataFrame,
    table: str,
    type_overrides: dict[str, str] | None = None,
    not_null: list[str] | None = None,
) -> DataFrame:
    """Load ``df`` into ``table`` keeping its column order.

    An override beats the source type; a value that does not fit its new
    type, or a NULL in a required column, fails the load and the previous
    table stays. Decimal overrides round half away from zero.
    """
    overrides = type_overrides or {}
    required = set(not_null or [])
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in overrides:
            c = strict_cast(c, overrides[name], name)
        if name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required column {name} holds NULL"))).otherwise(c)
        cols.append(c.alias(name))
    return materialize_table(df.select(*cols), table)
