"""People behind the patient registrations: one record each, and their erasure.

One person may be registered under several ids, and one id may have borne
different tax ids (CPF) over time. Ids that ever shared a valid CPF, directly
or through other ids, belong to one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.functions.identity import cpf_valid_digits
from camadas.functions.text import blank_to_null
from camadas.operators.erasure import create_erasable, erase
from camadas.operators.graph import connected_components
from camadas.operators.merge import scd2_versions, state_suffix
from camadas.operators.projection import select_aliased
from camadas.operators.sinks import materialize_table
from camadas.plans import schemas as S
from camadas.plans.patients import PATIENT_COLUMNS, patients
from camadas.plans.patients import _DIGITS, _VALID

CROSSWALK_TABLE = "gold.pessoa_cadastro"
PEOPLE_TABLE = "gold.pessoa"
SURVIVING = ["nome", "cpf", "email", "telefone", "rua", "cidade", "uf"]


def people_of_ids(registrations: DataFrame) -> DataFrame:
    """registrations(id, cpf, ...) -> id, person_id: the smallest id of the same person.

    Each id is linked to the smallest one that bore the same CPF, so a CPF on
    many ids makes as many links and no more.
    """
    borne = registrations.where(F.col("id").isNotNull()).select("id", cpf_valid_digits(F.col("cpf")).alias("cpf")).distinct().checkpoint()
    held = borne.where(F.col("cpf").isNotNull())
    first = held.groupBy(F.col("cpf").alias("_cpf")).agg(F.min("id").alias("dst"))
    links = held.join(first, F.col("cpf") == F.col("_cpf")).select(F.col("id").alias("src"), "dst")
    ids = borne.select(F.col("id").alias("node")).distinct()
    return connected_components(ids, links).select(F.col("node").alias("id"), F.col("component").alias("person_id"))


def newest(value: Column, loaded: str = "_loaded_at") -> Column:
    """The newest usable value of a column with its load time, NULL when there is none."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col(loaded).alias("at"), value.alias("value"))))


def patients_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per person, each column with its newest usable value.

    Registrations are reduced per id first, then per person, so a person with
    many deliveries costs no more than its ids. Publishes the people and the
    crosswalk from every patient id.
    """
    rows = patients(spark, data_dir).where(F.col("id").isNotNull())
    crosswalk = materialize_table(people_of_ids(rows), CROSSWALK_TABLE)
    usable = {c: cpf_valid_digits(F.col(c)) if c == "cpf" else blank_to_null(F.col(c)) for c in SURVIVING}
    per_id = rows.groupBy(F.col("id").alias("_id")).agg(*[newest(v).alias(c) for c, v in usable.items()])
    merged = (
        crosswalk.join(per_id, F.col("id") == F.col("_id")).groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("n_ids"), *[F.max(c).alias(c) for c in SURVIVING])
    )
    return materialize_table(merged.select("person_id", "n_ids", *[F.col(f"{c}.value").alias(c) for c in SURVIVING]), PEOPLE_TABLE)


def shared_cpfs(registrations: DataFrame) -> DataFrame:
    """cpf: the valid CPFs that two or more ids have borne."""
    borne = registrations.select("id", cpf_valid_digits(F.col("cpf")).alias("cpf")).where(F.col("cpf").isNotNull())
    return borne.groupBy("cpf").agg(F.count_distinct("id").alias("n")).where(F.col("n") > 1).select("cpf")


def patient_layers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Declare the erasable patient table of each layer; layer -> table.

    Tables that exist stay as they are, so what was erased does not return.
    """
    tag = state_suffix(data_dir)
    rows = patients(spark, data_dir)
    history = scd2_versions(rows.select("id", "_loaded_at", *PATIENT_COLUMNS[1:]), "id", "_loaded_at", PATIENT_COLUMNS[1:])
    frames = {"bronze": rows, "gold": select_aliased(rows, S.GOLD_PATIENTS), "history": history}
    tables = {layer: f"{layer}.cadastro_cliente_apagavel_{tag}" for layer in frames}
    for layer, frame in frames.items():
        create_erasable(frame, tables[layer], "id")
    return tables


def patients_erasure(spark: SparkSession, data_dir: str, cpfs: DataFrame | None = None) -> DataFrame:
    """Erase the people who asked for it from the patient tables of every layer.

    ``cpfs`` holds their tax ids as eleven digits in a column cpf; without it,
    all that several ids share. An id that ever bore one of them is erased with
    all its rows. The log holds table names, counts and folders, nothing of the
    people. Returns the bronze rows that stay.
    """
    tables = patient_layers(spark, data_dir)
    bronze = spark.table(tables["bronze"])
    asked = (shared_cpfs(bronze) if cpfs is None else cpfs).select(F.col("cpf").alias("_asked")).distinct()
    borne = bronze.select("id", cpf_valid_digits(F.col("cpf")).alias("cpf"))
    # Written first: the tables it is read from are about to change.
    ids = borne.join(asked, F.col("cpf") == F.col("_asked"), "left_semi").select("id").distinct().checkpoint()
    # The bronze rows say which ids are asked for, so they go last: a stopped run can start again.
    for layer in ("gold", "history", "bronze"):
        erase(spark, tables[layer], ids, "id", log=f"history.apagamentos_{state_suffix(data_dir)}")
    return spark.table(tables["bronze"]).select("id", "nome", "cpf", "email", "telefone", "created_at", "_loaded_at")


_ROWS = f"(SELECT *, {_DIGITS} AS d FROM bronze_cadastro_cliente)"
_BORNE = f"SELECT DISTINCT id, CASE WHEN {_VALID} THEN d END AS cpf FROM {_ROWS} WHERE id IS NOT NULL"


def _newest_sql(column: str) -> str:
    usable = f"CASE WHEN {_VALID} THEN d END" if column == "cpf" else column
    kept = f"{usable} IS NOT NULL" if column == "cpf" else f"trim(regexp_replace({column}, '\\s+', ' ', 'g')) <> ''"
    return f"max({{'at': _loaded_at, 'value': {usable}}}) FILTER (WHERE {kept})['value'] AS {column}"


PATIENTS_GOLDEN_RECORD_SQL = f"""
WITH RECURSIVE borne AS ({_BORNE}),
links AS (SELECT a.id, min(b.id) AS other FROM borne a JOIN borne b USING (cpf) GROUP BY a.id, cpf),
both_ways AS (SELECT id, other FROM links UNION SELECT other, id FROM links UNION SELECT id, id FROM borne),
reached(id, other) AS (SELECT id, other FROM both_ways UNION SELECT r.id, b.other FROM reached r JOIN both_ways b ON r.other = b.id),
people AS (SELECT id, min(other) AS person_id FROM reached GROUP BY 1)
SELECT person_id, count(DISTINCT id) AS n_ids, {', '.join(_newest_sql(c) for c in SURVIVING)}
FROM {_ROWS} JOIN people USING (id) GROUP BY 1
"""

PATIENTS_ERASURE_SQL = f"""
WITH borne AS ({_BORNE}),
asked AS (SELECT cpf FROM borne WHERE cpf IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) > 1)
SELECT id, nome, cpf, email, telefone, created_at, _loaded_at FROM bronze_cadastro_cliente
WHERE id IS NULL OR id NOT IN (SELECT id FROM borne WHERE cpf IN (SELECT cpf FROM asked))
"""
