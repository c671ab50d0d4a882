"""Projections, filters, unions and scalar column transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camadas.functions.dates import parse_day_first, parse_day_first_strict


def _check_rename_map(mapping: dict[str, str]) -> None:
    targets = [t.lower() for t in mapping.values()]
    if len(set(targets)) != len(targets):
        raise ValueError("rename map sends two columns to one name")
    by_lower = {s.lower(): s for s in mapping}
    for t in mapping.values():
        s = by_lower.get(t.lower())
        if s is not None and mapping[s].lower() != t.lower():
            raise ValueError(f"rename map chains names through {t!r}")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by an explicit map; absent names are ignored, others stay.

    Names with dots or spaces are handled as plain names. A map that chains
    (a -> b -> c) or collides is rejected, since Spark renames would cascade.
    """
    _check_rename_map(mapping)
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns, ignoring absent ones."""
    return df.drop(*[n for n in names if n in df.columns])


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the listed columns in the listed order; an absent one is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def select_aliased(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Project, reorder and rename in one step: [(source, alias), ...]."""
    return df.select(*[F.col(f"`{s}`").alias(a) for s, a in mapping])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``; NULL rows are dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def cast_to_string(df: DataFrame, columns: list[str], null_text: str | None = None) -> DataFrame:
    """Force columns to text without parsing; NULL stays NULL unless ``null_text``."""
    repl = {}
    for c in columns:
        v = F.col(c).cast("string")
        repl[c] = F.coalesce(v, F.lit(null_text)) if null_text is not None else v
    return df.withColumns(repl)


def fill_null_cast_int(df: DataFrame, column: str, default: int = 0) -> DataFrame:
    """NULL and NaN become ``default``; numbers truncate toward zero.

    Text goes through decimal(38,9) so '2.0' gives 2; text that is not a
    number fails the job.
    """
    c = F.col(column)
    dtype = dict(df.dtypes)[column]
    if dtype in ("double", "float"):
        v = F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("decimal(38,9)")
    elif dtype == "string":
        t = F.trim(c)
        parsed = t.try_cast("decimal(38,9)")
        v = F.when(c.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"{column} is not a number: '"), c, F.lit("'")))
                   ).otherwise(parsed)
    else:
        v = c
    return df.withColumn(column, F.coalesce(v.cast("bigint"), F.lit(default).cast("bigint")))


def parse_date_dmy(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Day/month/4-digit-year text to a date, in place.

    Strict: a non-NULL value that is not a valid date fails the job.
    Not strict: such values become NULL.
    """
    c = F.col(column)
    v = parse_day_first_strict(c, column) if strict else parse_day_first(c)
    return df.withColumn(column, v)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast and joined on a constant key, so no task
    ever gathers the rows of ``df``.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )
