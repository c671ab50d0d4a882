"""The clinic's dimensional model.

Appointments name their doctor as text, and a doctor's specialty changes over
time. The model ties each appointment to one doctor and to the specialty that
doctor had when the appointment was booked, so that revenue of past months
does not move when somebody changes field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.functions.text import name_key
from camadas.operators.dedup import latest_per_key
from camadas.operators.merge import scd2_versions
from camadas.operators.quality import check_reference
from camadas.operators.sinks import materialize_table
from camadas.operators.temporal import as_of_join
from camadas.plans import schemas as S
from camadas.plans.reference_sql import name_key_sql as _nk
from camadas.sources.bronze import read_source
from camadas.storage import ensure_database, point_table_at, schema_ddl, write_version

DOCTOR_DIMENSION = "gold.dim_medico"
CALENDAR_DIMENSION = "gold.dim_calendario"
APPOINTMENT_FACT = "gold.fato_agendamento"


class BrokenReference(RuntimeError):
    """A fact names a row that its dimension lacks."""


def doctor_versions(doctors: DataFrame) -> DataFrame:
    """One row per doctor id and specialty it held: doctor_id, valid_from,
    valid_to (NULL: still valid), is_current, specialty.

    Of rows loaded at the same time the greatest specialty key counts.
    """
    states = (
        doctors.where(F.col("id").isNotNull())
        .select(F.col("id").alias("doctor_id"), "_loaded_at", name_key(F.col("area_atuacao")).alias("specialty"))
        .groupBy("doctor_id", "_loaded_at")
        .agg(F.max("specialty").alias("specialty"))
    )
    return scd2_versions(states, "doctor_id", "_loaded_at", ["specialty"])


def calendar(days: DataFrame, column: str) -> DataFrame:
    """One row for every day from the first to the last in ``column``."""
    bounds = days.agg(F.min(column).alias("first"), F.max(column).alias("last")).where(F.col("first").isNotNull())
    day = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day")
    return bounds.select(day).select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"), (F.weekday("day") + 1).alias("iso_weekday"),
        (F.weekday("day") >= 5).alias("is_weekend"),
    )


def doctors_by_written_name(names: DataFrame, column: str, doctors: DataFrame) -> DataFrame:
    """Each distinct value of ``column`` with ``match`` ('matched', 'ambiguous',
    'unmatched') and, where matched, the doctor_id it names."""
    known = doctors.select(name_key(F.col("nome")).alias("_key"), "id").groupBy("_key").agg(
        F.count_distinct("id").alias("_ids"), F.min("id").alias("_id")
    )
    written = names.select(column).distinct().where(F.col(column).isNotNull()).withColumn("_name", name_key(F.col(column)))
    ids = F.coalesce("_ids", F.lit(0))
    return written.join(known, F.col("_name") == F.col("_key"), "left").select(
        F.col(column).alias("_written"),
        F.when(ids == 1, "matched").when(ids > 1, "ambiguous").otherwise("unmatched").alias("match"),
        F.when(ids == 1, F.col("_id")).alias("doctor_id"),
    )


def clinic_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish doctor versions, a calendar and the appointment fact; returns the fact.

    The fact is written first and checked against the doctor dimension; only
    then does its table move to the new rows.
    """
    bronze = read_source(spark, data_dir, S.APPOINTMENTS)
    doctors = read_source(spark, data_dir, S.DOCTORS)
    ties = ["created_at", "data_agendada", "price", "nome_medico"]
    booked = latest_per_key(bronze.select("id", "_loaded_at", *ties), ["id"], "_loaded_at")
    versions = materialize_table(doctor_versions(doctors), DOCTOR_DIMENSION)

    names = doctors_by_written_name(bronze, "nome_medico", doctors)
    named = booked.join(names, F.col("nome_medico") == F.col("_written"), "left").withColumn(
        "match", F.coalesce("match", F.lit("unmatched"))
    )
    timed = as_of_join(named, versions, "doctor_id", "created_at", "valid_from", ["specialty"], first_if_earlier=True)
    fact = timed.select("id", "doctor_id", "match", "specialty", "data_agendada", "price", "created_at")

    ensure_database(spark, "gold")
    path = write_version(fact, APPOINTMENT_FACT)
    written = spark.read.schema(fact.schema).parquet(path)
    missing = check_reference(written, "doctor_id", versions, "doctor_id").count()
    if missing:
        raise BrokenReference(f"{missing} doctor(s) of the new appointment fact are not in the doctor dimension")
    materialize_table(calendar(written, "data_agendada"), CALENDAR_DIMENSION)
    point_table_at(spark, APPOINTMENT_FACT, path, schema_ddl(fact))
    return spark.table(APPOINTMENT_FACT)


CLINIC_STAR_SCHEMA_SQL = f"""
WITH booked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
    data_agendada DESC NULLS LAST, price DESC NULLS LAST, nome_medico DESC NULLS LAST) AS rn
    FROM bronze_agenda_medica WHERE id IS NOT NULL) WHERE rn = 1),
names AS (SELECT {_nk('nome')} AS k, count(DISTINCT id) AS n, min(id) AS doctor FROM bronze_cadastro_profissional GROUP BY 1),
states AS (SELECT id AS doctor, _loaded_at AS since, max({_nk('area_atuacao')}) AS specialty FROM bronze_cadastro_profissional GROUP BY 1, 2),
found AS (
  SELECT b.id, CASE WHEN n.n = 1 THEN n.doctor END AS doctor_id, coalesce(CASE WHEN n.n = 1 THEN 'matched' ELSE 'ambiguous' END, '') AS m,
         n.n, b.data_agendada, b.price, b.created_at
  FROM booked b LEFT JOIN names n ON {_nk('b.nome_medico')} = n.k)
SELECT id, doctor_id, CASE WHEN n IS NULL THEN 'unmatched' ELSE m END AS match, specialty, data_agendada, price, created_at FROM (
  SELECT f.*, s.specialty, row_number() OVER (PARTITION BY f.id ORDER BY s.since <= f.created_at DESC,
    CASE WHEN s.since <= f.created_at THEN s.since END DESC, s.since) AS rn
  FROM found f LEFT JOIN states s ON s.doctor = f.doctor_id) WHERE rn = 1
"""
