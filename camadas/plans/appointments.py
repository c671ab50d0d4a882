"""Appointment analytics over the bronze fact table.

Most jobs start from the *current* appointments: per non-NULL id the row
with the greatest ``_loaded_at`` (see :func:`current_appointments`). Doctor
names are matched by their name key (NFC, trimmed, spaces collapsed,
lower-cased). One doctor name holds about a tenth of all rows, so every job
that groups or joins by doctor aggregates first (partial aggregation before
the shuffle) and joins the small per-name result, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.functions.dates import utc_date, utc_hour, utc_weekday
from camadas.functions.text import name_key, trim_ws
from camadas.operators.dedup import latest_per_key
from camadas.operators.deltas import DeltaTable
from camadas.operators.merge import merge_batches, merge_latest, state_suffix
from camadas.operators.projection import select_aliased, with_scalars
from camadas.operators.sinks import materialize_table
from camadas.storage import read_table, split_publish
from camadas.plans import schemas as S
from camadas.plans.reference_sql import CURRENT_APPOINTMENTS_SQL as _CUR
from camadas.plans.reference_sql import CURRENT_DOCTORS_SQL as _DOCS
from camadas.plans.reference_sql import name_key_sql as _nk
from camadas.plans.reference_sql import trim_ws_sql as _tw
from camadas.sources.bronze import read_source

CURRENT_COLUMNS = ["id", "price", "description", "nome_medico", "data_agendada", "created_at", "_loaded_at"]
_HOURS_48_MICROS = 48 * 3_600_000_000


def appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, S.APPOINTMENTS)


def current_appointments(bronze: DataFrame, *columns: str) -> DataFrame:
    """Per non-NULL id the row with the greatest _loaded_at.

    Only ``columns`` (all, when none are named) are read and shuffled.
    """
    return latest_per_key(bronze.select(*CURRENT_COLUMNS), ["id"], "_loaded_at", columns)


def current_doctors(bronze_doctors: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(bronze_doctors, ["id"], "_loaded_at", columns)


def _revenue(price: str = "price"):
    return F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue")


def appointments_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows, rows arriving over 48 h after booking, worst delay."""
    delay = F.unix_micros("_loaded_at") - F.unix_micros("created_at")
    return (
        appointments(spark, data_dir)
        .select(F.col("_batch_id").alias("batch_id"), delay.alias("delay"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > _HOURS_48_MICROS).alias("n_late"),
            F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def appointments_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments, revenue and unpriced count per scheduled day."""
    cur = current_appointments(appointments(spark, data_dir), "price", "data_agendada")
    return cur.groupBy("data_agendada").agg(
        F.count(F.lit(1)).alias("n_appointments"),
        _revenue(),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
    )


def appointments_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload and revenue per doctor name key over current appointments.

    Names are normalized once per written form, after its rows are summed.
    """
    cur = current_appointments(appointments(spark, data_dir), "price", "nome_medico", "data_agendada")
    written = cur.groupBy("nome_medico").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"),
        F.min("data_agendada").alias("first_day"), F.max("data_agendada").alias("last_day"),
    )
    return written.groupBy(name_key(F.col("nome_medico")).alias("doctor_key")).agg(
        F.sum("n").alias("n_appointments"), _revenue(), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )


def _per_name(cur: DataFrame) -> DataFrame:
    """Current appointments pre-aggregated per written name, then per name key."""
    written = cur.groupBy("nome_medico").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"))
    return written.groupBy(name_key(F.col("nome_medico")).alias("doctor_key")).agg(
        F.sum("n").alias("n_appointments"), F.sum("price").alias("revenue")
    )


def revenue_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and appointments per specialty, by doctor name.

    A name key matching doctors of one specialty takes it ('unknown' when
    NULL); doctors disagreeing make it 'ambiguous'; no match or a NULL name
    is 'unmatched'.
    """
    per_name = _per_name(current_appointments(appointments(spark, data_dir), "price", "nome_medico"))
    docs = current_doctors(read_source(spark, data_dir, S.DOCTORS), "nome", "area_atuacao")
    spec = (
        docs.select(name_key(F.col("nome")).alias("doctor_key"), name_key(F.col("area_atuacao")).alias("spec"))
        .groupBy("doctor_key")
        .agg(
            F.count_distinct(F.coalesce(F.col("spec"), F.lit("\u0000"))).alias("n_specs"),
            F.max("spec").alias("spec"),
        )
    )
    specialty = (
        F.when(F.col("n_specs").isNull(), F.lit("unmatched"))
        .when(F.col("n_specs") > 1, F.lit("ambiguous"))
        .when(F.col("spec").isNull(), F.lit("unknown"))
        .otherwise(F.col("spec"))
    )
    return (
        per_name.join(spec, "doctor_key", "left")
        .select(specialty.alias("specialty"), "n_appointments", "revenue")
        .groupBy("specialty")
        .agg(F.sum("n_appointments").alias("n_appointments"), F.sum("revenue").alias("revenue"))
    )


def unmatched_doctor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment doctor names matching no registered doctor row."""
    appts = (
        appointments(spark, data_dir)
        .where(F.col("nome_medico").isNotNull())
        .select(name_key(F.col("nome_medico")).alias("doctor_key"), "nome_medico")
        .groupBy("doctor_key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("nome_medico").alias("example"))
    )
    doctor_keys = read_source(spark, data_dir, S.DOCTORS).select(name_key(F.col("nome")).alias("doctor_key")).distinct()
    return appts.join(doctor_keys, "doctor_key", "left_anti")


def _per_doctor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_appointments(appointments(spark, data_dir), "price", "nome_medico", "data_agendada").where(
        F.col("nome_medico").isNotNull() & F.col("data_agendada").isNotNull()
    )
    return (
        cur.withColumn("doctor_key", name_key(F.col("nome_medico")))
        .groupBy("doctor_key", "data_agendada")
        .agg(F.count(F.lit(1)).alias("n_appointments"), _revenue().alias("day_revenue"))
    )


def doctor_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor and scheduled day: revenue and running total.

    The window runs over per-day aggregates, so a doctor's partition holds
    at most one row per calendar day however many appointments they have.
    """
    w = Window.partitionBy("doctor_key").orderBy("data_agendada").rowsBetween(Window.unboundedPreceding, 0)
    return _per_doctor_day(spark, data_dir).withColumn("running_revenue", F.sum("day_revenue").over(w)).select(
        "doctor_key", "data_agendada", "n_appointments", "day_revenue", "running_revenue"
    )


def doctor_busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's three scheduled days with the most appointments."""
    w = Window.partitionBy("doctor_key").orderBy(F.col("n_appointments").desc(), F.col("data_agendada").asc())
    return (
        _per_doctor_day(spark, data_dir)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 3)
        .select("doctor_key", "rank", "data_agendada", "n_appointments")
    )


def appointments_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current appointments by UTC weekday (1 = Monday) and hour of booking."""
    cur = current_appointments(appointments(spark, data_dir), "created_at")
    return (
        cur.select(utc_weekday(F.col("created_at")).alias("weekday"), utc_hour(F.col("created_at")).alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("n_appointments"))
    )


def appointment_lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure: count, mean, min and max days booked ahead."""
    cur = current_appointments(appointments(spark, data_dir), "description", "data_agendada", "created_at").where(
        F.col("data_agendada").isNotNull() & F.col("description").isNotNull()
    )
    lead = F.datediff("data_agendada", utc_date(F.col("created_at")))
    return (
        cur.select(name_key(F.col("description")).alias("procedure"), lead.alias("lead"))
        .groupBy("procedure")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("lead").alias("mean_lead_days"),
            F.min("lead").cast("bigint").alias("min_lead_days"),
            F.max("lead").cast("bigint").alias("max_lead_days"),
        )
    )


def _priced_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_appointments(appointments(spark, data_dir), "price", "description").where(
        F.col("description").isNotNull() & F.col("price").isNotNull()
    )
    return cur.select("id", name_key(F.col("description")).alias("procedure"), "price")


def _quartile(share: float) -> Column:
    """Interpolated between the two prices around position share * (total - 1)."""
    at = F.lit(share) * (F.col("total") - 1)
    below = F.min(F.when(F.col("upto") > F.floor(at), F.col("price")))
    above = F.min(F.when(F.col("upto") > F.ceil(at), F.col("price")))
    return below + (above - below) * F.max(at - F.floor(at))


def appointment_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments priced beyond three interquartile ranges of their procedure.

    Quartiles are exact. They are read off running counts per distinct price,
    so a procedure with a third of all rows brings only its price list to one
    task. A procedure with one appointment cannot hold an outlier and gets no
    bounds. The current (id, procedure, price) rows are checkpointed once, for
    both the bounds and the join back, which AQE plans by the bounds' size.
    """
    priced = _priced_procedures(spark, data_dir).checkpoint()
    prices = priced.groupBy("procedure", "price").agg(F.count(F.lit(1)).alias("n"))
    procedure = Window.partitionBy("procedure")
    placed = prices.select(
        "procedure", "price",
        F.sum("n").over(procedure.orderBy("price")).alias("upto"), F.sum("n").over(procedure).alias("total"),
    ).where("total > 1")
    bounds = placed.groupBy("procedure").agg(_quartile(0.25).alias("q1"), _quartile(0.75).alias("q3")).select(
        "procedure",
        (F.col("q1") - F.lit(3) * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + F.lit(3) * (F.col("q3") - F.col("q1"))).alias("high"),
    )
    return (
        priced.join(bounds, "procedure")
        .where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
        .select("id", "procedure", "price", "low", "high")
    )


def appointment_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per procedure.

    ``percentile_approx`` with accuracy 1000 keeps each answer's rank within
    0.1% of the group size, and its sketch merges map-side, so a procedure
    holding a third of all rows costs no more than a small one.
    """
    q = F.percentile_approx("price", [0.5, 0.9], 1000)
    return (
        _priced_procedures(spark, data_dir)
        .groupBy("procedure")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("procedure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def doctor_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Doctor name keys holding at least ``share`` of all appointment rows.

    Counts are exact: a grouped count with map-side partial aggregation
    ships one row per key per task, which is as cheap as a sketch and has
    no error.
    """
    written = appointments(spark, data_dir).groupBy("nome_medico").agg(F.count(F.lit(1)).alias("n"))
    counts = written.groupBy(name_key(F.col("nome_medico")).alias("doctor_key")).agg(F.sum("n").alias("est_rows"))
    return with_total(counts, "est_rows", "n_total").where(
        F.col("doctor_key").isNotNull() & (F.col("est_rows") >= F.lit(share) * F.col("n_total"))
    ).select("doctor_key", "est_rows")


def with_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach the grand total of ``column`` to every row (a one-row
    broadcast joined on a constant key)."""
    return with_scalars(df, df.agg(F.sum(column).alias(alias)))


RULES = ["null_id", "null_price", "negative_price", "null_doctor", "null_date", "before_booking"]
QUARANTINE_TABLE = "quarantine.bronze_agenda_medica"
VALIDATED_TABLE = "silver.agenda_medica_validada"


def validation_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the broken rules, in rule order."""
    checks = {
        "null_id": F.col("id").isNull(),
        "null_price": F.col("price").isNull(),
        "negative_price": F.col("price") < 0,
        "null_doctor": F.col("nome_medico").isNull() | (trim_ws(F.col("nome_medico")) == ""),
        "null_date": F.col("data_agendada").isNull(),
        "before_booking": F.col("data_agendada") < utc_date(F.col("created_at")),
    }
    flags = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES])
    return df.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def appointment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw appointment rows: failing rows go to a quarantine table,
    passing rows are published unchanged; returns the failures.

    The rules are evaluated once: a single job writes both sides,
    partitioned by outcome, and each side becomes its own table.
    """
    src = appointments(spark, data_dir)
    checked = validation_reasons(src).withColumn("failed", F.size("reasons") > 0)
    split_publish(checked, "failed", {
        True: (QUARANTINE_TABLE, src.columns + ["reasons"]),
        False: (VALIDATED_TABLE, src.columns),
    })
    return read_table(spark, QUARANTINE_TABLE).select("id", F.col("_loaded_at").alias("loaded_at"), "reasons")


def doctor_appointments_lookup(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Every appointment row booked for one doctor name, however typed.

    Without ``name`` the busiest doctor name key is looked up (found with a
    grouped count and a top-1, never a driver-side scan).
    """
    appts = appointments(spark, data_dir).select(*S.SILVER_COLUMNS[S.APPOINTMENTS])
    keyed = appts.withColumn("_key", name_key(F.col("nome_medico")))
    if name is not None:
        return keyed.where(F.col("_key") == name_key(F.lit(name))).drop("_key")
    top = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("_key").asc())
        .limit(1)
        .select("_key")
    )
    return keyed.join(F.broadcast(top), "_key").drop("_key")


def doctor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current doctors with the appointments and revenue of their name key."""
    per_name = _per_name(current_appointments(appointments(spark, data_dir), "price", "nome_medico"))
    docs = current_doctors(read_source(spark, data_dir, S.DOCTORS), "nome", "area_atuacao").withColumn("doctor_key", name_key(F.col("nome")))
    return docs.join(per_name, "doctor_key", "left").select(
        "id",
        "nome",
        "area_atuacao",
        F.coalesce("n_appointments", F.lit(0).cast("bigint")).alias("n_appointments"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


GOLD_CURRENT_TABLE = "gold.agenda_medica_atual"


def gold_appointments_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold appointments from the merged current state, replaced atomically."""
    cur = current_appointments(appointments(spark, data_dir))
    return materialize_table(select_aliased(cur, S.GOLD_APPOINTMENTS), GOLD_CURRENT_TABLE)


def appointments_upsert_merge(spark: SparkSession, data_dir: str, batches_per_commit: int | None = None) -> DataFrame:
    """Current appointments kept by merging bronze load batches in order.

    State (current table, merge log, quarantine of NULL-id rows) is kept per
    input dataset, so a rerun merges only new batches.
    """
    tag = state_suffix(data_dir)
    return merge_batches(
        appointments(spark, data_dir),
        f"current.agenda_medica_{tag}",
        "_batch_id",
        ["id"],
        "_loaded_at",
        CURRENT_COLUMNS,
        f"quarantine.agenda_medica_{tag}",
        batches_per_commit=batches_per_commit,
    )


def appointments_batch_rollback(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Current appointments without one faulty load batch, as if it had never come.

    Every batch is merged first. Withdrawing one writes a line of the table's
    log: its appointments fall back to what other batches say of them, and
    those that no other batch holds are gone. Without ``batch`` the one with
    most rows is withdrawn.
    """
    bronze = appointments(spark, data_dir)
    ties = ("created_at", "data_agendada", "price", "nome_medico", "description")
    table = DeltaTable(spark, f"current.agenda_medica_retirada_{state_suffix(data_dir)}", ("id",), ("_loaded_at", *ties))
    table.create(bronze.select(*CURRENT_COLUMNS))
    merged = table.batches()
    late = [r[0] for r in bronze.select("_batch_id").distinct().collect() if str(r[0]) not in merged]
    if late:
        table.merge(bronze.where(F.col("_batch_id").isin(late)).select(*CURRENT_COLUMNS, "_batch_id"), F.col("_batch_id"))
    if batch is None:
        sizes = bronze.groupBy("_batch_id").count().orderBy(F.desc("count"), "_batch_id").first()
        batch = sizes and sizes[0]
    table.withdraw(batch)
    return table.current()


def doctors_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current doctor registry: each id with its most recently loaded row."""
    tag = state_suffix(data_dir)
    src = read_source(spark, data_dir, S.DOCTORS).select("id", "nome", "area_atuacao", "created_at", "_loaded_at")
    return merge_latest(src, f"current.cadastro_profissional_{tag}", ["id"], "_loaded_at")



def appointments_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered appointments whose price or description changed.

    Deliveries of an id are ordered by ``_loaded_at`` (exact copies once);
    each delivery that differs from the previous one in price or
    description (NULL-safe) gives a row with both states. A window per id
    holds only that id's few deliveries.
    """
    rows = (
        appointments(spark, data_dir)
        .where(F.col("id").isNotNull())
        .select("id", "_loaded_at", "price", "description")
        .distinct()
    )
    w = Window.partitionBy("id").orderBy("_loaded_at", F.col("price").asc_nulls_first(), F.col("description").asc_nulls_first())
    paired = rows.select(
        "id",
        F.lag("_loaded_at").over(w).alias("loaded_at_before"),
        F.col("_loaded_at").alias("loaded_at_after"),
        F.lag("price").over(w).alias("price_before"),
        F.col("price").alias("price_after"),
        F.lag("description").over(w).alias("description_before"),
        F.col("description").alias("description_after"),
    )
    return paired.where(
        F.col("loaded_at_before").isNotNull()
        & (
            ~F.col("price_before").eqNullSafe(F.col("price_after"))
            | ~F.col("description_before").eqNullSafe(F.col("description_after"))
        )
    )


def doctor_specialty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor ids whose specialty changed between consecutive loads.

    Specialties compare by name key, so a re-typed spelling is no change.
    """
    rows = (
        read_source(spark, data_dir, S.DOCTORS)
        .select("id", "nome", "_loaded_at", name_key(F.col("area_atuacao")).alias("specialty"))
        .distinct()
    )
    w = Window.partitionBy("id").orderBy("_loaded_at", F.col("specialty").asc_nulls_first(), F.col("nome").asc_nulls_first())
    paired = rows.select(
        "id",
        "nome",
        F.col("_loaded_at").alias("changed_at"),
        F.lag("specialty").over(w).alias("old_specialty"),
        F.col("specialty").alias("new_specialty"),
        F.lag("_loaded_at").over(w).alias("_prev_at"),
    )
    return paired.where(
        F.col("_prev_at").isNotNull() & ~F.col("old_specialty").eqNullSafe(F.col("new_specialty"))
    ).drop("_prev_at")



def doctor_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current doctors whose name key is shared with another doctor id.

    Appointments carry only a doctor's name, so these are the doctors whose
    appointments cannot be told apart. One row per doctor id: its name key,
    name and specialty as loaded, and how many ids share the key. Counts
    are grouped first and joined back, so no name gathers its rows in one
    task.
    """
    docs = current_doctors(read_source(spark, data_dir, S.DOCTORS), "nome", "area_atuacao").withColumn("doctor_key", name_key(F.col("nome")))
    shared = docs.groupBy("doctor_key").agg(F.count(F.lit(1)).alias("n_sharing")).where(F.col("n_sharing") > 1)
    return docs.join(shared, "doctor_key").select("doctor_key", "id", "nome", "area_atuacao", "n_sharing")


# Reference SQL (DuckDB) for the jobs above, used by the test suite.

APPOINTMENTS_LATE_ARRIVALS_SQL = """
SELECT _batch_id AS batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(_loaded_at) - epoch_us(created_at) > 172800000000) AS n_late,
       CAST(floor(max(epoch_us(_loaded_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM bronze_agenda_medica GROUP BY _batch_id
"""

APPOINTMENTS_DAILY_REVENUE_SQL = f"""
SELECT data_agendada, count(*) AS n_appointments, coalesce(sum(price), 0.0) AS revenue,
       count(*) FILTER (WHERE price IS NULL) AS n_unpriced
FROM ({_CUR}) c GROUP BY data_agendada
"""

APPOINTMENTS_BY_DOCTOR_SQL = f"""
SELECT {_nk('nome_medico')} AS doctor_key, count(*) AS n_appointments,
       coalesce(sum(price), 0.0) AS revenue, min(data_agendada) AS first_day, max(data_agendada) AS last_day
FROM ({_CUR}) c GROUP BY 1
"""

REVENUE_BY_SPECIALTY_SQL = f"""
WITH spec AS (
  SELECT {_nk('nome')} AS doctor_key,
         count(DISTINCT coalesce({_nk('area_atuacao')}, chr(0))) AS n_specs,
         max({_nk('area_atuacao')}) AS spec
  FROM ({_DOCS}) d GROUP BY 1
), a AS (SELECT {_nk('nome_medico')} AS doctor_key, price FROM ({_CUR}) c)
SELECT CASE WHEN s.n_specs IS NULL THEN 'unmatched' WHEN s.n_specs > 1 THEN 'ambiguous'
            WHEN s.spec IS NULL THEN 'unknown' ELSE s.spec END AS specialty,
       count(*) AS n_appointments, sum(price) AS revenue
FROM a LEFT JOIN spec s ON a.doctor_key = s.doctor_key GROUP BY 1
"""

UNMATCHED_DOCTOR_NAMES_SQL = f"""
SELECT {_nk('nome_medico')} AS doctor_key, count(*) AS n_rows, min(nome_medico) AS example
FROM bronze_agenda_medica
WHERE nome_medico IS NOT NULL
  AND {_nk('nome_medico')} NOT IN (SELECT {_nk('nome')} FROM bronze_cadastro_profissional)
GROUP BY 1
"""

_PER_DOCTOR_DAY = f"""
SELECT {_nk('nome_medico')} AS doctor_key, data_agendada, count(*) AS n_appointments,
       coalesce(sum(price), 0.0) AS day_revenue
FROM ({_CUR}) c WHERE nome_medico IS NOT NULL AND data_agendada IS NOT NULL GROUP BY 1, 2
"""

DOCTOR_RUNNING_REVENUE_SQL = f"""
SELECT doctor_key, data_agendada, n_appointments, day_revenue,
       sum(day_revenue) OVER (PARTITION BY doctor_key ORDER BY data_agendada
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM ({_PER_DOCTOR_DAY}) d
"""

DOCTOR_BUSIEST_DAYS_SQL = f"""
SELECT doctor_key, rank, data_agendada, n_appointments FROM (
  SELECT doctor_key, data_agendada, n_appointments,
         CAST(row_number() OVER (PARTITION BY doctor_key ORDER BY n_appointments DESC, data_agendada) AS INTEGER) AS rank
  FROM ({_PER_DOCTOR_DAY}) d) r
WHERE rank <= 3
"""

APPOINTMENTS_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(created_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n_appointments
FROM ({_CUR}) c GROUP BY 1, 2
"""

APPOINTMENT_LEAD_TIME_STATS_SQL = f"""
SELECT {_nk('description')} AS procedure, count(*) AS n,
       avg(data_agendada - CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS mean_lead_days,
       CAST(min(data_agendada - CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS min_lead_days,
       CAST(max(data_agendada - CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS max_lead_days
FROM ({_CUR}) c WHERE data_agendada IS NOT NULL AND description IS NOT NULL GROUP BY 1
"""

APPOINTMENT_PRICE_OUTLIERS_SQL = f"""
WITH p AS (SELECT id, {_nk('description')} AS procedure, price FROM ({_CUR}) c
           WHERE description IS NOT NULL AND price IS NOT NULL),
b AS (SELECT procedure, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p GROUP BY 1)
SELECT p.id, p.procedure, p.price, b.q1 - 3 * (b.q3 - b.q1) AS low, b.q3 + 3 * (b.q3 - b.q1) AS high
FROM p JOIN b USING (procedure)
WHERE p.price < b.q1 - 3 * (b.q3 - b.q1) OR p.price > b.q3 + 3 * (b.q3 - b.q1)
"""

APPOINTMENT_VALIDATION_SQL = f"""
SELECT id, loaded_at, reasons FROM (
  SELECT id, _loaded_at AS loaded_at, list_filter([
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN price IS NULL THEN 'null_price' END,
      CASE WHEN price < 0 THEN 'negative_price' END,
      CASE WHEN nome_medico IS NULL OR {_tw('nome_medico')} = '' THEN 'null_doctor' END,
      CASE WHEN data_agendada IS NULL THEN 'null_date' END,
      CASE WHEN data_agendada < CAST(created_at AT TIME ZONE 'UTC' AS DATE) THEN 'before_booking' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_agenda_medica) v
WHERE len(reasons) > 0
"""

DOCTOR_ACTIVITY_SUMMARY_SQL = f"""
WITH a AS (SELECT {_nk('nome_medico')} AS doctor_key, count(*) AS n, sum(price) AS revenue FROM ({_CUR}) c GROUP BY 1)
SELECT d.id, d.nome, d.area_atuacao, coalesce(a.n, 0) AS n_appointments, coalesce(a.revenue, 0.0) AS revenue
FROM ({_DOCS}) d LEFT JOIN a ON {_nk('d.nome')} = a.doctor_key
"""

GOLD_APPOINTMENTS_CURRENT_SQL = f"""
SELECT id, price AS preco, description AS descricao, nome_medico AS nome_do_medico,
       data_agendada AS data_do_agendamento, created_at AS criado_em
FROM ({_CUR}) c
"""

APPOINTMENTS_UPSERT_MERGE_SQL = _CUR

DOCTORS_UPSERT_MERGE_SQL = _DOCS

DOCTOR_HEAVY_HITTERS_SQL = f"""
WITH k AS (SELECT {_nk('nome_medico')} AS doctor_key FROM bronze_agenda_medica),
c AS (SELECT doctor_key, count(*) AS est_rows FROM k GROUP BY 1)
SELECT doctor_key, est_rows FROM c
WHERE doctor_key IS NOT NULL AND est_rows >= 0.05 * (SELECT count(*) FROM k)
"""

APPOINTMENTS_PRICE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT id, _loaded_at, price, description FROM bronze_agenda_medica WHERE id IS NOT NULL),
p AS (SELECT id,
        lag(_loaded_at) OVER w AS loaded_at_before, _loaded_at AS loaded_at_after,
        lag(price) OVER w AS price_before, price AS price_after,
        lag(description) OVER w AS description_before, description AS description_after
      FROM r WINDOW w AS (PARTITION BY id ORDER BY _loaded_at, price NULLS FIRST, description NULLS FIRST))
SELECT * FROM p WHERE loaded_at_before IS NOT NULL
  AND (price_before IS DISTINCT FROM price_after OR description_before IS DISTINCT FROM description_after)
"""

DOCTOR_SPECIALTY_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT id, nome, _loaded_at, {_nk('area_atuacao')} AS specialty FROM bronze_cadastro_profissional),
p AS (SELECT id, nome, _loaded_at AS changed_at, lag(specialty) OVER w AS old_specialty, specialty AS new_specialty,
             lag(_loaded_at) OVER w AS prev_at
      FROM r WINDOW w AS (PARTITION BY id ORDER BY _loaded_at, specialty NULLS FIRST, nome NULLS FIRST))
SELECT id, nome, changed_at, old_specialty, new_specialty FROM p
WHERE prev_at IS NOT NULL AND old_specialty IS DISTINCT FROM new_specialty
"""

DOCTOR_HOMONYMS_SQL = f"""
WITH d AS (SELECT *, {_nk('nome')} AS doctor_key FROM ({_DOCS}) c),
s AS (SELECT doctor_key, count(*) AS n_sharing FROM d GROUP BY 1 HAVING count(*) > 1)
SELECT d.doctor_key, d.id, d.nome, d.area_atuacao, s.n_sharing FROM d JOIN s USING (doctor_key)
"""

DOCTOR_APPOINTMENTS_LOOKUP_SQL = f"""
WITH k AS (SELECT id, price, description, nome_medico, data_agendada, created_at, {_nk('nome_medico')} AS doctor_key
           FROM bronze_agenda_medica),
top AS (SELECT doctor_key FROM k WHERE doctor_key IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, doctor_key LIMIT 1)
SELECT id, price, description, nome_medico, data_agendada, created_at FROM k JOIN top USING (doctor_key)
"""

_WORST_BATCH = "SELECT _batch_id FROM bronze_agenda_medica GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"

APPOINTMENTS_BATCH_ROLLBACK_SQL = f"""
SELECT id, price, description, nome_medico, data_agendada, created_at, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
    data_agendada DESC NULLS LAST, price DESC NULLS LAST, nome_medico DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM bronze_agenda_medica WHERE id IS NOT NULL AND _batch_id <> ({_WORST_BATCH})) WHERE rn = 1
"""
