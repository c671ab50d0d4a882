"""Daily appointment demand per specialty for the coming weeks.

Each scheduled day's volume of current appointments is attributed to a
specialty through the doctor's name (as in the revenue report). The forecast
for a future day is the mean volume on the same weekday over the trailing
``weeks`` weeks before the cut-off, the last day bookings were taken; days
without appointments count as zero. Everything is aggregated per
(specialty, day) before any join, so a busy doctor or specialty never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.functions.dates import utc_date
from camadas.functions.text import name_key
from camadas.operators.projection import with_scalars
from camadas.plans import schemas as S
from camadas.plans.appointments import appointments, current_appointments, current_doctors
from camadas.sources.bronze import read_source


def specialty_of_names(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_doctors(read_source(spark, data_dir, S.DOCTORS), "nome", "area_atuacao")
    return (
        docs.select(name_key(F.col("nome")).alias("doctor_key"), name_key(F.col("area_atuacao")).alias("spec"))
        .groupBy("doctor_key")
        .agg(F.count_distinct(F.coalesce("spec", F.lit("\u0000"))).alias("n_specs"), F.max("spec").alias("spec"))
        .select(
            "doctor_key",
            F.when(F.col("n_specs") > 1, F.lit("ambiguous"))
            .when(F.col("spec").isNull(), F.lit("unknown"))
            .otherwise(F.col("spec"))
            .alias("specialty"),
        )
    )


def appointments_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast of daily appointments per specialty for ``horizon_days``."""
    cur = current_appointments(appointments(spark, data_dir), "nome_medico", "data_agendada", "created_at")
    per_name_day = (
        cur.where(F.col("data_agendada").isNotNull())
        .select(name_key(F.col("nome_medico")).alias("doctor_key"), "data_agendada")
        .groupBy("doctor_key", "data_agendada")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = (
        per_name_day.join(specialty_of_names(spark, data_dir), "doctor_key", "left")
        .select(F.coalesce("specialty", F.lit("unmatched")).alias("specialty"), "data_agendada", "n")
        .groupBy("specialty", "data_agendada")
        .agg(F.sum("n").alias("n"))
    )
    cutoff = cur.agg(F.max(utc_date(F.col("created_at"))).alias("cutoff"))
    history = (
        with_scalars(daily, cutoff)
        .where(
            (F.col("data_agendada") > F.date_sub(F.col("cutoff"), 7 * weeks))
            & (F.col("data_agendada") <= F.col("cutoff"))
        )
        .select("specialty", F.dayofweek("data_agendada").alias("weekday"), "n")
        .groupBy("specialty", "weekday")
        .agg((F.sum("n") / F.lit(weeks)).alias("forecast"))
    )
    horizon = with_scalars(daily.select("specialty").distinct(), cutoff).select(
        "specialty",
        F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", horizon_days))).alias("day"),
    ).withColumn("weekday", F.dayofweek("day"))
    return horizon.join(history, ["specialty", "weekday"], "left").select(
        "specialty", "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast")
    )
