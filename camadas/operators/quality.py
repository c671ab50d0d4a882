"""Data tests and audits: not-null, unique, primary key, contracts,
freshness and a column profile. Checks return DataFrames of violations and
block nothing; only :func:`check_contract` raises, because it gates writes."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; the test passes when there are none."""
    return df.where(F.col(column).isNull())


def not_null_failures(df: DataFrame, column: str) -> Column:
    """Aggregate expression: the number of NULL values of ``column``."""
    return F.count_if(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value with its row count (value, n_records).

    A partial-then-final hash aggregate: map tasks pre-count their values,
    so a hot value ships one row per task.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_primary_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key groups holding a NULL part or more than one row.

    Columns: the key columns, n_records and violation ('null' or 'duplicate').
    """
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("violation", F.when(any_null, F.lit("null")).when(F.col("n_records") > 1, F.lit("duplicate")))
        .where(F.col("violation").isNotNull())
    )


class ContractError(ValueError):
    """A DataFrame does not match the declared column contract."""


def check_reference(df: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of ``column`` that ``target`` does not hold as ``key``, with their rows.

    Values are counted before they are looked up, so a common one is one row.
    """
    used = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return used.join(target.select(F.col(key).alias("_key")), F.col(column) == F.col("_key"), "left_anti")


def contract_schema(contract: list[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in contract))


def compare_to_contract(df: DataFrame, contract: list[tuple[str, str]]) -> list[tuple[str, str | None, str | None, str]]:
    """Per column: (name, expected, actual, status) over the union of names.

    status is 'ok', 'missing', 'extra' or 'type_mismatch'. Nullability and
    order are ignored. Metadata only: no data is read.
    """
    expected = {f.name: f.dataType.simpleString() for f in contract_schema(contract).fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for name in list(expected) + [n for n in actual if n not in expected]:
        e, a = expected.get(name), actual.get(name)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif e != a:
            status = "type_mismatch"
        else:
            status = "ok"
        out.append((name, e, a, status))
    return out


def check_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Return ``df`` in contract order, or raise if names or types differ.

    Nothing is cast: a mistyped column blocks the write.
    """
    bad = [r for r in compare_to_contract(df, contract) if r[3] != "ok"]
    if bad:
        raise ContractError(f"contract violated: {bad}")
    return df.select(*[F.col(f"`{n}`") for n, _ in contract])


def source_freshness(
    sources: dict[str, DataFrame],
    loaded_at: dict[str, str],
    as_of,
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Grade each source by the age of its newest load at ``as_of``, a UTC
    instant as text or datetime.

    'error' if older than ``error_hours``, 'warn' if older than
    ``warn_hours``, else 'pass'; both bounds are strict. An empty source is
    'error' with NULL age. Each source costs one global max aggregate.
    """
    parts = []
    instant = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(as_of)
    as_of_col = F.lit(instant if instant.tzinfo else instant.replace(tzinfo=UTC))
    for name, df in sources.items():
        parts.append(
            df.agg(F.max(loaded_at[name]).alias("max_loaded_at"))
            .select(F.lit(name).alias("source"), "max_loaded_at")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    micros = F.unix_micros(as_of_col) - F.unix_micros("max_loaded_at")
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return out.select(
        "source",
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(micros > error_hours * 3_600_000_000, F.lit("error"))
        .when(micros > warn_hours * 3_600_000_000, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: n_rows, n_null and n_blank (strings empty after trim).

    One scan and one single-row aggregate per table, then an unpivot.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.trim(F.regexp_replace(c, r"\s+", " ")) == "").alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{f.name}', `n__{f.name}`, `b__{f.name}`" for f in df.schema.fields
    )
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.schema.fields)}, {stack}) AS (column_name, n_null, n_blank)",
        "n_rows",
    ).select("table_name", "column_name", "n_rows", "n_null", "n_blank")


def _digest(df: DataFrame, column: str) -> Column:
    """128 bits that stand for a value; NULL stays NULL."""
    instant = df.schema[column].dataType.typeName() == "timestamp"
    text = (F.unix_micros(column) if instant else F.col(column)).cast("string")
    return F.unhex(F.md5(text.cast("binary")))


def column_dependencies(df: DataFrame) -> DataFrame:
    """Per ordered pair of columns, the fewest rows to remove so that the first fixes the second.

    Values compare exactly and NULL equals NULL. Of the rows with one
    determinant value those with its most frequent dependent value can stay.
    Each pair of columns is counted once for both directions, over digests of
    the values, and counts combine before every shuffle, so neither long texts
    nor frequent values weigh on a task. A task counts the pairs of one column
    only, since it holds each different pair that it meets: ``df`` is read once
    per column.

    Columns: determinant, dependent, n_exceptions.
    """
    names = df.columns
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    hashed = df.select(*[_digest(df, c).alias(f"_{i}") for i, c in enumerate(names)])

    def pairs_of(i: int) -> DataFrame:
        later = range(i + 1, len(names))
        cells = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"_{i}").alias("a"), F.col(f"_{j}").alias("b")) for j in later]
        return hashed.select(F.inline(F.array(*cells)))

    met = reduce(DataFrame.unionAll, map(pairs_of, range(len(names) - 1)))
    counts = met.groupBy("i", "j", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(
        F.struct(F.col("i").alias("x"), F.col("j").alias("y"), F.col("a").alias("v")),
        F.struct(F.col("j").alias("x"), F.col("i").alias("y"), F.col("b").alias("v")),
    )
    per_value = counts.select("n", F.inline(both)).groupBy("x", "y", "v").agg((F.sum("n") - F.max("n")).alias("n"))
    found = per_value.groupBy("x", "y").agg(F.sum("n").alias("n"))
    named = [(x, y, names[x], names[y]) for pair in pairs for x, y in (pair, pair[::-1])]
    every = df.sparkSession.createDataFrame(named, "x int, y int, determinant string, dependent string")
    return every.join(found, ["x", "y"], "left").select("determinant", "dependent", F.coalesce("n", F.lit(0)).alias("n_exceptions"))
