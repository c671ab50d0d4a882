"""The warehouse models: silver views, gold tables and the starter models.

Lineage is straight: bronze source -> silver view -> gold table. Silver
models are persistent views over catalog tables, so a change of source shows
through without a rebuild. Gold models are tables replaced atomically; the
contracted ones are checked against their declared schema before any write.
All of them are narrow projections: no exchange and no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.operators.projection import parse_date_dmy, select_aliased, union_all, filter_equals
from camadas.operators.quality import check_contract
from camadas.operators.sinks import layer_routed_publish, materialize_table, materialize_view
from camadas.plans import schemas as S
from camadas.sources.bronze import model_scan, register_source, source_scan

DEFAULT_DATABASE = "dw"


def silver_sql(source_table: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM {source_table}"


def build_silver(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Register the bronze source and publish its silver view."""
    table = register_source(spark, data_dir, source)
    source_scan(spark, table)
    view = f"silver.{S.SILVER_VIEWS[source]}"
    return materialize_view(spark, view, silver_sql(table, S.SILVER_COLUMNS[source]))


def silver_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """View silver.silver_agenda_medica: id, price, description, doctor name,
    scheduled day and creation time of every bronze appointment row."""
    return build_silver(spark, data_dir, S.APPOINTMENTS)


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """View silver.silver_cadastro_cliente: identity, contact and address."""
    return build_silver(spark, data_dir, S.PATIENTS)


def silver_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """View silver.silver_cadastro_medico: id, name, specialty, creation time."""
    return build_silver(spark, data_dir, S.DOCTORS)


def silver_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """View silver.silver_empregos_jaragua_do_sul; the date stays text."""
    return build_silver(spark, data_dir, S.POSTINGS)


def gold_appointments_frame(silver: DataFrame) -> DataFrame:
    return select_aliased(silver, S.GOLD_APPOINTMENTS)


def gold_patients_frame(silver: DataFrame) -> DataFrame:
    return check_contract(select_aliased(silver, S.GOLD_PATIENTS), S.PATIENTS_CONTRACT)


def gold_doctors_frame(silver: DataFrame) -> DataFrame:
    return check_contract(select_aliased(silver, S.GOLD_DOCTORS), S.DOCTORS_CONTRACT)


def gold_job_postings_frame(silver: DataFrame, strict: bool = True) -> DataFrame:
    return check_contract(parse_date_dmy(silver, "data_publicada", strict=strict), S.POSTINGS_CONTRACT)


def gold_appointments(spark: SparkSession, data_dir: str, rebuild_silver: bool = True) -> DataFrame:
    """Table gold.agenda_medica: silver appointments with Portuguese names.

    Reads through the silver view, published first unless
    ``rebuild_silver`` is False (a warehouse build publishes all silver
    views before any gold table).
    """
    if rebuild_silver:
        silver_appointments(spark, data_dir)
    df = gold_appointments_frame(model_scan(spark, "silver.silver_agenda_medica"))
    return materialize_table(df, S.GOLD_TABLES["agenda_medica"])


def gold_patients(spark: SparkSession, data_dir: str, rebuild_silver: bool = True) -> DataFrame:
    """Contract-checked table gold.cadastro_cliente."""
    if rebuild_silver:
        silver_patients(spark, data_dir)
    df = gold_patients_frame(model_scan(spark, "silver.silver_cadastro_cliente"))
    return materialize_table(df, S.GOLD_TABLES["cadastro_cliente"])


def gold_doctors(spark: SparkSession, data_dir: str, rebuild_silver: bool = True) -> DataFrame:
    """Contract-checked table gold.cadastro_medicos."""
    if rebuild_silver:
        silver_doctors(spark, data_dir)
    df = gold_doctors_frame(model_scan(spark, "silver.silver_cadastro_medico"))
    return materialize_table(df, S.GOLD_TABLES["cadastro_medicos"])


def publish_job_postings(silver: DataFrame) -> DataFrame:
    """Replace the gold postings table from silver rows; one unreadable date fails the build."""
    return materialize_table(gold_job_postings_frame(silver), S.GOLD_TABLES["empregos_jaragua"])


def gold_job_postings(spark: SparkSession, data_dir: str, rebuild_silver: bool = True) -> DataFrame:
    """Contract-checked table gold.empregos_jaragua_do_sul.

    The publication date is parsed strictly: one unreadable non-NULL value
    fails the build and the previous table stays as it was.
    """
    if rebuild_silver:
        silver_job_postings(spark, data_dir)
    return publish_job_postings(model_scan(spark, "silver.silver_empregos_jaragua_do_sul"))


def starter_first(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Starter table ``my_first_dbt_model``: two literal rows, 1 and NULL."""
    one = spark.range(1).select(F.lit(1).cast("bigint").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("bigint").alias("id"))
    name = layer_routed_publish(
        spark, union_all(one, null), "my_first_dbt_model", "example/my_first_dbt_model.sql",
        "table", default_schema=database,
    )
    return spark.table(name)


def starter_filtered(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Starter view ``my_second_dbt_model``: rows of the first with id = 1."""
    sql = f"SELECT * FROM {database}.my_first_dbt_model WHERE id = 1"
    name = layer_routed_publish(
        spark, sql, "my_second_dbt_model", "example/my_second_dbt_model.sql",
        "view", default_schema=database,
    )
    return filter_equals(spark.table(name), "id", 1)


# Reference SQL (DuckDB) for the models above, used by the test suite.
SILVER_APPOINTMENTS_SQL = f"SELECT {', '.join(S.SILVER_COLUMNS[S.APPOINTMENTS])} FROM bronze_agenda_medica"
SILVER_PATIENTS_SQL = f"SELECT {', '.join(S.SILVER_COLUMNS[S.PATIENTS])} FROM bronze_cadastro_cliente"
SILVER_DOCTORS_SQL = f"SELECT {', '.join(S.SILVER_COLUMNS[S.DOCTORS])} FROM bronze_cadastro_profissional"
SILVER_JOB_POSTINGS_SQL = f"SELECT {', '.join(S.SILVER_COLUMNS[S.POSTINGS])} FROM bronze_scraping_empregos_jgua"
GOLD_APPOINTMENTS_SQL = (
    "SELECT " + ", ".join(f"{a} AS {b}" for a, b in S.GOLD_APPOINTMENTS) + " FROM bronze_agenda_medica"
)
GOLD_PATIENTS_SQL = "SELECT " + ", ".join(f"{a} AS {b}" for a, b in S.GOLD_PATIENTS) + " FROM bronze_cadastro_cliente"
GOLD_DOCTORS_SQL = "SELECT " + ", ".join(f"{a} AS {b}" for a, b in S.GOLD_DOCTORS) + " FROM bronze_cadastro_profissional"
