"""How the clinic's bookings looked at earlier points in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.functions.dates import utc_date
from camadas.functions.text import name_key
from camadas.operators.dedup import latest_per_key
from camadas.plans import schemas as S
from camadas.plans.reference_sql import name_key_sql as _nk
from camadas.sources.bronze import read_source

_DAY_MICROS = 86_400_000_000


def revenue_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's appointments and revenue, as known when it closed and now.

    A delivery states an appointment from its load until the next one. A month
    closes once, so each state can count at one close only, that of the month it
    schedules; all closes are thus settled in one pass over the deliveries.
    """
    states = (
        read_source(spark, data_dir, S.APPOINTMENTS).where(F.col("id").isNotNull())
        .groupBy("id", F.unix_micros("_loaded_at").alias("since"))
        .agg(F.max(F.struct("data_agendada", "price")).alias("state"))
    )
    deliveries = Window.partitionBy("id").orderBy("since")
    closes = F.unix_date(F.add_months("month", 1)).cast("bigint") * _DAY_MICROS
    timed = states.select(
        F.trunc("state.data_agendada", "month").alias("month"), F.col("state.price").alias("price"), "since",
        F.lead("since").over(deliveries).alias("until"), F.min("since").over(deliveries).alias("first"),
    ).where(F.col("month").isNotNull()).withColumn("closes", closes)
    now = F.col("until").isNull()
    at_close = (F.col("since") < F.col("closes")) & (now | (F.col("until") >= F.col("closes")))

    def revenue(counted):
        return F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0.0))

    return timed.where(now | at_close).groupBy("month").agg(
        F.count_if(at_close).alias("n_at_close"), revenue(at_close).alias("revenue_at_close"),
        F.count_if(now).alias("n_now"), revenue(now).alias("revenue_now"),
        F.count_if(now & (F.col("first") >= F.col("closes"))).alias("n_late"),
    )


def doctor_waiting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments booked but not yet due, per doctor and day on which that changed.

    Joins and leaves are counted per written name and day before names are
    normalized, so a busy doctor is a few rows by then.
    """
    ties = ["created_at", "data_agendada", "price", "nome_medico"]
    bronze = read_source(spark, data_dir, S.APPOINTMENTS).select("id", "_loaded_at", *ties)
    joined = utc_date(F.col("created_at"))
    moves = F.explode(F.array(
        F.struct(joined.alias("day"), F.lit(1).alias("joins"), F.lit(0).alias("leaves")),
        F.struct(F.col("data_agendada").alias("day"), F.lit(0).alias("joins"), F.lit(1).alias("leaves")),
    )).alias("move")
    per_name = (
        latest_per_key(bronze, ["id"], "_loaded_at").where(F.col("data_agendada") > joined).select("nome_medico", moves)
        .groupBy("nome_medico", "move.day").agg(F.sum("move.joins").alias("joins"), F.sum("move.leaves").alias("leaves"))
    )
    days = per_name.groupBy(name_key(F.col("nome_medico")).alias("doctor_key"), "day").agg(
        F.sum("joins").alias("n_joined"), F.sum("leaves").alias("n_left")
    )
    upto = Window.partitionBy("doctor_key").orderBy("day")
    return days.withColumn("n_waiting", F.sum(F.col("n_joined") - F.col("n_left")).over(upto))


_MONTH_STATE = """
SELECT id, price, CAST(date_trunc('month', data_agendada) AS DATE) AS month, close FROM (
  SELECT b.*, m.close, row_number() OVER (PARTITION BY b.id, m.close ORDER BY _loaded_at DESC, data_agendada DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM bronze_agenda_medica b, closes m WHERE b.id IS NOT NULL AND b._loaded_at < m.close) WHERE rn = 1
"""

REVENUE_MONTH_CLOSE_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', data_agendada) AS DATE) AS month FROM bronze_agenda_medica WHERE data_agendada IS NOT NULL),
closes AS (SELECT CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS close, month AS closed FROM months
           UNION ALL SELECT TIMESTAMPTZ '9999-01-01 00:00:00+00', NULL),
states AS ({_MONTH_STATE}),
firsts AS (SELECT id, min(_loaded_at) AS first FROM bronze_agenda_medica GROUP BY 1),
closed AS (SELECT s.month, count(*) AS n, coalesce(sum(price), 0.0) AS revenue FROM states s JOIN closes c ON s.close = c.close AND s.month = c.closed GROUP BY 1),
now AS (SELECT s.month, count(*) AS n, coalesce(sum(price), 0.0) AS revenue,
               count(*) FILTER (WHERE f.first >= CAST(s.month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') AS late
        FROM states s JOIN firsts f USING (id) WHERE year(s.close) > 9000 AND s.month IS NOT NULL GROUP BY 1)
SELECT month, coalesce(c.n, 0) AS n_at_close, coalesce(c.revenue, 0.0) AS revenue_at_close, coalesce(n.n, 0) AS n_now,
       coalesce(n.revenue, 0.0) AS revenue_now, coalesce(n.late, 0) AS n_late
FROM closed c FULL JOIN now n USING (month)
"""

DOCTOR_WAITING_LIST_SQL = f"""
WITH booked AS (
  SELECT {_nk('nome_medico')} AS doctor_key, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS joined, data_agendada AS due FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
      data_agendada DESC NULLS LAST, price DESC NULLS LAST, nome_medico DESC NULLS LAST) AS rn
    FROM bronze_agenda_medica WHERE id IS NOT NULL) WHERE rn = 1),
waits AS (SELECT * FROM booked WHERE due > joined),
days AS (SELECT doctor_key, joined AS day FROM waits UNION SELECT doctor_key, due FROM waits)
SELECT d.doctor_key, d.day, count(*) FILTER (WHERE w.joined = d.day) AS n_joined, count(*) FILTER (WHERE w.due = d.day) AS n_left,
       count(*) FILTER (WHERE w.joined <= d.day AND w.due > d.day) AS n_waiting
FROM days d JOIN waits w ON w.doctor_key IS NOT DISTINCT FROM d.doctor_key GROUP BY 1, 2
"""
