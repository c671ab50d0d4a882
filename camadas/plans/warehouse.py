"""Warehouse runs and audits: build, data tests, routing, typed loads,
freshness, key checks, contract reports and column profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from camadas.functions.dates import utc_date
from camadas.operators.projection import filter_not_null, select_aliased, union_all
from camadas.operators.quality import (
    check_not_null,
    check_primary_key,
    check_unique,
    column_profile,
    compare_to_contract,
    source_freshness as grade_freshness,
)
from camadas.operators.sinks import routing_database, routing_rule, typed_table_load as load_typed
from camadas.operators.projection import parse_date_dmy
from camadas.plans import models as M
from camadas.plans import schemas as S
from camadas.sources.bronze import read_source
from camadas.storage import table_kind

# (model name, database, alias, kind, builder) in build order: silver
# before the gold table that reads it, starter models last.
MODELS = [
    ("silver_agenda_medica", "silver", "silver_agenda_medica", "view", M.silver_appointments),
    ("silver_cadastro_cliente", "silver", "silver_cadastro_cliente", "view", M.silver_patients),
    ("silver_cadastro_medico", "silver", "silver_cadastro_medico", "view", M.silver_doctors),
    ("silver_empregos_jaragua", "silver", "silver_empregos_jaragua_do_sul", "view", M.silver_job_postings),
    ("agenda_medica", "gold", "agenda_medica", "table", M.gold_appointments),
    ("cadastro_cliente", "gold", "cadastro_cliente", "table", M.gold_patients),
    ("cadastro_medicos", "gold", "cadastro_medicos", "table", M.gold_doctors),
    ("empregos_jaragua", "gold", "empregos_jaragua_do_sul", "table", M.gold_job_postings),
    ("my_first_dbt_model", None, "my_first_dbt_model", "table", None),
    ("my_second_dbt_model", None, "my_second_dbt_model", "view", None),
]

# The model that a model reads, where it reads one.
READS = {
    "agenda_medica": "silver_agenda_medica",
    "cadastro_cliente": "silver_cadastro_cliente",
    "cadastro_medicos": "silver_cadastro_medico",
    "empregos_jaragua": "silver_empregos_jaragua",
    "my_second_dbt_model": "my_first_dbt_model",
}
logger = logging.getLogger(__name__)


def _build_one(spark: SparkSession, data_dir: str, model, database: str) -> str | None:
    """Build a model; the whole error text when that fails."""
    name, db, _, _, builder = model
    try:
        if name == "my_first_dbt_model":
            M.starter_first(spark, database)
        elif name == "my_second_dbt_model":
            M.starter_filtered(spark, database)
        elif db == "gold":
            builder(spark, data_dir, rebuild_silver=False)
        else:
            builder(spark, data_dir)
        return None
    except Exception as exc:
        return str(exc) or type(exc).__name__


def build_warehouse(spark: SparkSession, data_dir: str, database: str = M.DEFAULT_DATABASE) -> list[tuple[str, str, str, str | None]]:
    """Build the ten models in order. A failure stops only the model that reads
    the failed one; both keep what they held before.

    Returns (database, alias, kind, error text or None) per model.
    """
    out, failed = [], set()
    for model in MODELS:
        name, db, alias, kind, _ = model
        source = READS.get(name)
        error = f"not built: {source} failed" if source in failed else _build_one(spark, data_dir, model, database)
        if error is not None:
            failed.add(name)
            logger.warning("%s.%s: %s", db or database, alias, error)
        out.append((db or database, alias, kind, error))
    return out


def warehouse_build(spark: SparkSession, data_dir: str, database: str = M.DEFAULT_DATABASE) -> DataFrame:
    """Build the warehouse and report each relation's outcome and row count."""
    parts = []
    for db, alias, kind, error in build_warehouse(spark, data_dir, database):
        head = [F.lit(db).alias("database"), F.lit(alias).alias("relation"), F.lit(kind).alias("kind")]
        if error is None:
            parts.append(
                spark.table(f"{db}.{alias}")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(*head, F.lit("success").alias("status"), "row_count")
            )
        else:
            parts.append(
                spark.range(1).select(*head, F.lit("error").alias("status"), F.lit(None).cast("bigint").alias("row_count"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_data_tests(spark: SparkSession, database: str = M.DEFAULT_DATABASE) -> DataFrame:
    """The twelve declared tests: not_null on id for all ten models and
    unique on id for the two starter models. Changes no data."""
    tests = [(name, db or database, alias, "not_null") for name, db, alias, _, _ in MODELS]
    tests += [(name, db or database, alias, "unique") for name, db, alias, _, _ in MODELS if db is None]
    parts = []
    for name, db, alias, test in tests:
        head = [F.lit(name).alias("relation"), F.lit("id").alias("column_name"), F.lit(test).alias("test_type")]
        rel = f"{db}.{alias}"
        if table_kind(spark, rel) is None:
            parts.append(spark.range(1).select(*head, F.lit(None).cast("bigint").alias("failures")))
            continue
        df = spark.table(rel)
        if test == "not_null":
            agg = check_not_null(df, "id").agg(F.count(F.lit(1)).alias("failures"))
        else:
            agg = check_unique(df, "id").agg(F.count(F.lit(1)).alias("failures"))
        parts.append(agg.select(*head, "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status",
        F.when(F.col("failures").isNull(), F.lit("error")).when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")),
    )


def warehouse_tests(spark: SparkSession, data_dir: str, database: str = M.DEFAULT_DATABASE) -> DataFrame:
    """Build the warehouse, then run its twelve data tests."""
    build_warehouse(spark, data_dir, database)
    return run_data_tests(spark, database)


def layer_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database each manifest node publishes to, by the seven ordered rules."""
    nodes = read_source(spark, data_dir, S.MODEL_NODES)
    rule = routing_rule(F.col("resource_type"), F.col("path"), F.col("custom_schema"), F.col("target_name"))
    return nodes.select(
        "node_id",
        routing_database(rule, F.col("custom_schema"), F.col("default_schema")).alias("database"),
        rule.cast("int").alias("rule"),
    )


TYPED_APPOINTMENTS_TABLE = "bronze.bronze_agenda_medica_typed"


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of bronze appointments: price as decimal(12,2), _batch_id as
    int, created_at required. A bad value fails the load; the previous table
    stays."""
    df = read_source(spark, data_dir, S.APPOINTMENTS)
    return load_typed(
        df,
        TYPED_APPOINTMENTS_TABLE,
        type_overrides={"price": "decimal(12,2)", "_batch_id": "int"},
        not_null=["created_at"],
    )


FRESHNESS_AS_OF = "2025-01-02 00:00:00"
LOADED_AT = {
    S.APPOINTMENTS: "_loaded_at",
    S.PATIENTS: "_loaded_at",
    S.DOCTORS: "_loaded_at",
    S.POSTINGS: "created_at",
}


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Grade the four bronze sources pass, warn or error at ``as_of`` (UTC)."""
    sources = {name: read_source(spark, data_dir, name).select(LOADED_AT[name]) for name in S.BRONZE_SOURCES}
    return grade_freshness(sources, LOADED_AT, as_of)


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null test on the appointment key: every silver row with NULL id."""
    return check_not_null(M.silver_appointments(spark, data_dir), "id")


def null_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver appointments without NULL-id rows (the dormant filter as a job)."""
    return filter_not_null(M.silver_appointments(spark, data_dir), "id")


def repeated_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL id repeated within a bronze source, with its row count."""
    parts = [
        check_unique(read_source(spark, data_dir, name).select("id"), "id").select(
            F.lit(name).alias("source"), "id", "n_records"
        )
        for name in S.BRONZE_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PK_RELATIONS = [
    ("cadastro_cliente", S.PATIENTS),
    ("cadastro_medicos", S.DOCTORS),
    ("empregos_jaragua_do_sul", S.POSTINGS),
]


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and duplicated ids of the three contracted gold relations.

    Gold keeps one row per bronze row and passes id through, so the audit
    reads only the id column of each source.
    """
    parts = [
        check_primary_key(read_source(spark, data_dir, src).select("id"), ["id"]).select(
            F.lit(rel).alias("relation"), "id", "n_records", "violation"
        )
        for rel, src in PK_RELATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contracted gold model's derived schema with its contract.

    Uses only the analysed plans' schemas; no data is read.
    """
    def silver(src):
        return read_source(spark, data_dir, src).select(*S.SILVER_COLUMNS[src])

    derived = {
        "cadastro_cliente": (select_aliased(silver(S.PATIENTS), S.GOLD_PATIENTS), S.PATIENTS_CONTRACT),
        "cadastro_medicos": (select_aliased(silver(S.DOCTORS), S.GOLD_DOCTORS), S.DOCTORS_CONTRACT),
        "empregos_jaragua": (parse_date_dmy(silver(S.POSTINGS), "data_publicada", strict=False), S.POSTINGS_CONTRACT),
    }
    rows = [
        (model, name, expected, actual, status)
        for model, (df, contract) in derived.items()
        for name, expected, actual, status in compare_to_contract(df, contract)
    ]
    return spark.createDataFrame(
        rows, StructType.fromDDL("model string, column_name string, expected_type string, actual_type string, status string")
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze table and column: row count, NULLs and blank strings."""
    parts = [column_profile(read_source(spark, data_dir, name), name) for name in S.BRONZE_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the jobs above, used by the test suite.
LAYER_ROUTING_SQL = """
SELECT node_id,
  CASE WHEN resource_type = 'seed' THEN trim(custom_schema)
       WHEN contains(path, 'ouro') THEN 'ouro'
       WHEN contains(path, 'silver') THEN 'silver'
       WHEN contains(path, 'gold') THEN 'gold'
       WHEN custom_schema IS NULL THEN default_schema
       WHEN target_name = 'prod' THEN default_schema || '_' || trim(custom_schema)
       ELSE default_schema END AS database,
  CAST(CASE WHEN resource_type = 'seed' THEN 1 WHEN contains(path, 'ouro') THEN 2
       WHEN contains(path, 'silver') THEN 3 WHEN contains(path, 'gold') THEN 4
       WHEN custom_schema IS NULL THEN 5 WHEN target_name = 'prod' THEN 6 ELSE 7 END AS INTEGER) AS rule
FROM model_nodes
"""

TYPED_TABLE_LOAD_SQL = """
SELECT id, CAST(price AS DECIMAL(12, 2)) AS price, description, nome_medico, data_agendada, created_at,
       CAST(_batch_id AS INTEGER) AS _batch_id, _loaded_at
FROM bronze_agenda_medica
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'bronze_agenda_medica' AS source, max(_loaded_at) AS max_loaded_at FROM bronze_agenda_medica
  UNION ALL SELECT 'bronze_cadastro_cliente', max(_loaded_at) FROM bronze_cadastro_cliente
  UNION ALL SELECT 'bronze_cadastro_profissional', max(_loaded_at) FROM bronze_cadastro_profissional
  UNION ALL SELECT 'bronze_scraping_empregos_jgua', max(created_at) FROM bronze_scraping_empregos_jgua)
SELECT source, max_loaded_at, age AS age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age > 172800 THEN 'error' WHEN age > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-02 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age
      FROM m) x
"""

NULL_KEY_ROWS_SQL = (
    "SELECT id, price, description, nome_medico, data_agendada, created_at FROM bronze_agenda_medica WHERE id IS NULL"
)
NULL_KEY_FILTER_SQL = (
    "SELECT id, price, description, nome_medico, data_agendada, created_at FROM bronze_agenda_medica WHERE id IS NOT NULL"
)

REPEATED_KEY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, id, count(*) AS n_records FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
    for t in S.BRONZE_SOURCES
)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, id, count(*) AS n_records, "
    f"CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS violation "
    f"FROM {src} GROUP BY id HAVING id IS NULL OR count(*) > 1"
    for rel, src in PK_RELATIONS
)


def warehouse_daily_run(spark: SparkSession, data_dir: str, as_of: str = FRESHNESS_AS_OF, database: str = M.DEFAULT_DATABASE) -> DataFrame:
    """Scheduled run: freshness, employee load, build, then data tests.

    Stage policy: a freshness *check* that cannot run stops the day (nothing
    is built on unknown inputs); stale sources are reported and the build
    continues, since gold keeps the previous tables when a model fails. The
    employee load is independent of the models: its failure is reported
    and the run continues. Data tests always run after the build, and a
    failing test changes no data. Output: one row per stage with its status
    ('ok', 'warn', 'failed' or 'skipped') and a short detail.
    """
    from camadas.plans import employees

    stages: list[tuple[str, str, str]] = []
    try:
        grades = {r.source: r.status for r in source_freshness(spark, data_dir, as_of).collect()}
        worst = "error" if "error" in grades.values() else "warn" if "warn" in grades.values() else "pass"
        detail = ", ".join(f"{k}={v}" for k, v in sorted(grades.items()))
        stages.append(("freshness", {"pass": "ok", "warn": "warn", "error": "warn"}[worst], detail))
    except Exception as exc:
        stages.append(("freshness", "failed", str(exc)))
        for name in ("employees_load", "build", "tests"):
            stages.append((name, "skipped", "freshness check failed"))
        return spark.createDataFrame(stages, "stage string, status string, detail string")

    try:
        n = employees.employees_bronze_reload(spark, data_dir).count()
        stages.append(("employees_load", "ok", f"{n} rows loaded"))
    except Exception as exc:
        stages.append(("employees_load", "failed", str(exc)))

    built = build_warehouse(spark, data_dir, database)
    failed = [f"{db}.{alias} ({error})" for db, alias, _, error in built if error is not None]
    stages.append(("build", "ok" if not failed else "warn", f"{len(built) - len(failed)} built; failed: {', '.join(failed) or 'none'}"))

    results = run_data_tests(spark, database).collect()
    bad = [f"{r.test_type}({r.relation})={r.status}" for r in results if r.status != "pass"]
    stages.append(("tests", "ok" if not bad else "warn", f"{len(results) - len(bad)} passed; " + ("; ".join(bad) or "none failed")))
    return spark.createDataFrame(stages, "stage string, status string, detail string")


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blank = f"count(*) FILTER (WHERE trim(regexp_replace({name}, '\\s+', ' ', 'g')) = '')" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, CAST({blank} AS BIGINT) AS n_blank FROM {table}"
        )
    return " UNION ALL ".join(parts)


_TEXT_COLUMNS = {
    S.APPOINTMENTS: ["description", "nome_medico"],
    S.PATIENTS: ["uf", "cpf", "rua", "nome", "email", "bairro", "cidade", "numero", "telefone"],
    S.DOCTORS: ["nome", "area_atuacao"],
    S.POSTINGS: [
        "nome_da_vaga", "nome_da_empresa", "data_publicada", "numero_de_vagas", "senioridade",
        "formato_disponibilidade", "area_de_atuacao", "cidade", "regiao", "logo_da_empresa", "saber_mais",
    ],
}
_ALL_COLUMNS = {
    S.APPOINTMENTS: S.SILVER_COLUMNS[S.APPOINTMENTS] + ["_batch_id", "_loaded_at"],
    S.PATIENTS: S.SILVER_COLUMNS[S.PATIENTS] + ["_loaded_at"],
    S.DOCTORS: S.SILVER_COLUMNS[S.DOCTORS] + ["_loaded_at"],
    S.POSTINGS: S.SILVER_COLUMNS[S.POSTINGS] + ["_scrape_run"],
}

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, [(c, c in _TEXT_COLUMNS[t]) for c in _ALL_COLUMNS[t]]) for t in S.BRONZE_SOURCES
)


def source_volume_monitor(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Days on which a source received far fewer or far more rows than usual.

    Rows are counted per source and UTC load day, days without any included.
    Usual is the median of the ``days`` days before, or of as many as there are;
    less than half of it is 'low', more than twice is 'high'.
    """
    loaded = {S.APPOINTMENTS: "_loaded_at", S.PATIENTS: "_loaded_at", S.DOCTORS: "_loaded_at", S.POSTINGS: "created_at"}
    counts = union_all(*[
        read_source(spark, data_dir, name).groupBy(utc_date(F.col(at)).alias("load_day")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("source"), "load_day", "n")
        for name, at in loaded.items()
    ])
    every = counts.groupBy("source").agg(F.explode(F.sequence(F.min("load_day"), F.max("load_day"))).alias("load_day"))
    before = Window.partitionBy("source").orderBy("load_day").rowsBetween(-days, -1)
    daily = every.join(counts, ["source", "load_day"], "left").select("source", "load_day", F.coalesce("n", F.lit(0)).alias("n_rows"))
    # Spark has no median over a moving frame; a frame holds a few days only.
    framed = daily.withColumn("past", F.array_sort(F.collect_list("n_rows").over(before)))
    size = F.size("past")
    middle = (F.get("past", F.floor((size - 1) / 2).cast("int")) + F.get("past", F.floor(size / 2).cast("int"))) / 2
    usual = framed.select("source", "load_day", "n_rows", middle.alias("usual_rows"))
    status = F.when(2 * F.col("n_rows") < F.col("usual_rows"), "low").when(F.col("n_rows") > 2 * F.col("usual_rows"), "high").otherwise("ok")
    return usual.withColumn("status", status)


_LOADS = " UNION ALL ".join(
    f"SELECT '{t}' AS source, CAST({c} AT TIME ZONE 'UTC' AS DATE) AS load_day FROM {t}"
    for t, c in ((S.APPOINTMENTS, "_loaded_at"), (S.PATIENTS, "_loaded_at"), (S.DOCTORS, "_loaded_at"), (S.POSTINGS, "created_at"))
)
SOURCE_VOLUME_MONITOR_SQL = f"""
WITH l AS ({_LOADS}),
d AS (SELECT source, CAST(unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS DATE) AS load_day FROM l GROUP BY 1),
n AS (SELECT d.source, d.load_day, count(l.source) AS n_rows FROM d LEFT JOIN l ON l.source = d.source AND l.load_day = d.load_day GROUP BY 1, 2),
u AS (SELECT a.source, a.load_day, a.n_rows, CAST(median(b.n_rows) AS DOUBLE) AS usual_rows
      FROM n a LEFT JOIN n b ON a.source = b.source AND b.load_day < a.load_day AND b.load_day >= a.load_day - 28 GROUP BY 1, 2, 3)
SELECT *, CASE WHEN n_rows < usual_rows / 2 THEN 'low' WHEN n_rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status FROM u
"""
