"""Gold tables brought up to date load day by load day.

A full build reads all of bronze every time. Here a run reads only the rows of
load days that came since the last run and adds them to delta tables keyed by
id, one per gold table; a view of each shows the declared gold columns of the
newest row per id.

A run first writes the new days of all four tables, where nobody sees them, and
then shows them. Whatever fails before (a breach of contract, a lost job) leaves
every gold table as it was, and the next run starts at the same day.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.functions.dates import utc_date
from camadas.operators.deltas import DeltaTable
from camadas.operators.merge import state_suffix
from camadas.operators.projection import parse_date_dmy, select_aliased, union_all
from camadas.operators.quality import check_contract
from camadas.operators.sinks import materialize_view
from camadas.plans import schemas as S
from camadas.plans.reference_sql import day_first_sql
from camadas.sources.bronze import read_source

DATABASE = "gold_diario"

# Gold table -> bronze source, its load time, gold columns by source column, contract.
RELATIONS = {
    "agenda_medica": (S.APPOINTMENTS, "_loaded_at", S.GOLD_APPOINTMENTS, None),
    "cadastro_cliente": (S.PATIENTS, "_loaded_at", S.GOLD_PATIENTS, S.PATIENTS_CONTRACT),
    "cadastro_medicos": (S.DOCTORS, "_loaded_at", S.GOLD_DOCTORS, S.DOCTORS_CONTRACT),
    "empregos_jaragua_do_sul": (S.POSTINGS, "created_at", [(c, c) for c in S.SILVER_COLUMNS[S.POSTINGS]], S.POSTINGS_CONTRACT),
}


def gold_rows(bronze: DataFrame, relation: str) -> DataFrame:
    """The gold columns of bronze rows, after their load time as ``_loaded``."""
    _, loaded, columns, contract = RELATIONS[relation]
    if relation == "empregos_jaragua_do_sul":
        bronze = parse_date_dmy(bronze, "data_publicada", strict=False)
    if contract:
        check_contract(select_aliased(bronze, columns), contract)
    return select_aliased(bronze, [(loaded, "_loaded"), *columns])


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _new_days(bronze: DataFrame, loaded: str, table: DeltaTable, until: date | None) -> DataFrame:
    """The rows loaded since the table's last day, that day included, as more of it may have landed."""
    done = table.batches()
    if done:
        bronze = bronze.where(F.col(loaded) >= F.lit(_midnight(date.fromisoformat(max(done)))))
    if until:
        bronze = bronze.where(F.col(loaded) < F.lit(_midnight(until + timedelta(days=1))))
    return bronze


def day_counts(table: DeltaTable, relation: str) -> DataFrame:
    """Per load day how many ids were new, changed or the same, and how many the table then held."""
    days = table.deliveries().withColumn("load_day", F.to_date("_batch"))
    earlier = Window.partitionBy("id").orderBy("load_day")
    columns = [gold for _, gold in RELATIONS[relation][2] if gold != "id"]
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    known = days.where(F.col("id").isNotNull()).withColumn("_before", F.lag(F.struct(*columns)).over(earlier))
    kinds = known.select("load_day", F.when(F.col("_before").isNull(), "new").when(same, "same").otherwise("changed").alias("kind"))
    keyless = days.where(F.col("id").isNull()).select("load_day", F.lit(None).cast("string").alias("kind"))
    per_day = union_all(kinds, keyless).groupBy("load_day").agg(*[
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in (("new", "n_inserted"), ("changed", "n_updated"), ("same", "n_unchanged"))
    ])
    so_far = Window.partitionBy("relation").orderBy("load_day")
    return per_day.select(F.lit(relation).alias("relation"), "*").withColumn("n_total", F.sum("n_inserted").over(so_far))


def warehouse_incremental_build(spark: SparkSession, data_dir: str, until: date | None = None) -> DataFrame:
    """Add the load days since the last run to the four gold tables; reports every day so far.

    ``until`` is the last day to add. An id's newest row replaces its gold row;
    rows without an id never show. A run without new days changes nothing.
    State is kept per input dataset.
    """
    tag = state_suffix(data_dir)
    tables, written = {}, {}
    for relation, (source, loaded, columns, _) in RELATIONS.items():
        bronze = read_source(spark, data_dir, source)
        gold = [name for _, name in columns]
        table = DeltaTable(spark, f"{DATABASE}.{relation}_{tag}__dias", ("id",), ("_loaded", *[c for c in gold if c != "id"]))
        table.create(gold_rows(bronze, relation))
        written[relation] = table.write(gold_rows(_new_days(bronze, loaded, table, until), relation), utc_date(F.col("_loaded")))
        tables[relation] = table
    for relation, table in tables.items():
        table.show(written[relation])
        gold = ", ".join(name for _, name in RELATIONS[relation][2])
        materialize_view(spark, f"{DATABASE}.{relation}_{tag}", f"SELECT {gold} FROM {table.name}")
    return union_all(*[day_counts(table, relation) for relation, table in tables.items()])


def _relation_sql(relation: str) -> str:
    source, loaded, columns, _ = RELATIONS[relation]
    gold = ", ".join(f"{day_first_sql(a) if a == 'data_publicada' else a} AS {b}" for a, b in columns)
    others = [b for _, b in columns if b != "id"]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("_loaded", *others))
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in others)
    return f"""
SELECT '{relation}' AS relation, load_day, count(*) FILTER (kind = 'new') AS n_inserted, count(*) FILTER (kind = 'changed') AS n_updated,
       count(*) FILTER (kind = 'same') AS n_unchanged, CAST(sum(count(*) FILTER (kind = 'new')) OVER (ORDER BY load_day) AS BIGINT) AS n_total
FROM (SELECT load_day, CASE WHEN id IS NULL THEN NULL WHEN row_number() OVER w = 1 THEN 'new' WHEN {changed} THEN 'changed' ELSE 'same' END AS kind
      FROM (SELECT *, row_number() OVER (PARTITION BY id, load_day ORDER BY {order}) AS rn
            FROM (SELECT {loaded} AS _loaded, CAST({loaded} AT TIME ZONE 'UTC' AS DATE) AS load_day, {gold} FROM {source}))
      WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY load_day))
GROUP BY load_day"""


WAREHOUSE_INCREMENTAL_BUILD_SQL = " UNION ALL ".join(f"SELECT * FROM ({_relation_sql(r)})" for r in RELATIONS)
