"""Streaming ingest of appointments, job postings and API pages, and the
hourly booking windows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.operators.deltas import DeltaTable
from camadas.operators.merge import state_suffix
from camadas.plans import schemas as S
from camadas.plans.appointments import CURRENT_COLUMNS
from camadas.plans.employees import API_RECORDS_SQL, json_label_sql
from camadas.plans.reference_sql import CURRENT_APPOINTMENTS_SQL
from camadas.sources import api
from camadas.sources.bronze import source_path
from camadas.storage import ensure_database, read_table, replace_bucketed_table, replace_table, storage_root, table_kind

_LATENESS_MICROS = 48 * 3_600_000_000


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read bronze table ``name`` under ``data_dir`` as a file stream.

    The schema comes from the Parquet footer. A table landed as one file or
    as a folder of files is matched by a one-name glob.
    """
    path = source_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


RUN_PROPERTY = "camadas.stream.run"


def checkpoint_for(
    spark: SparkSession, tables: list[str], job: str, data_dir: str, name: str, handle: Callable[[DataFrame, int], None]
) -> str:
    """The checkpoint from which a stream feeding ``tables`` resumes.

    The first table carries the id of the run whose checkpoint matches what
    the tables hold. Without it (say, in a new catalog) all tables start again,
    empty and with the id of a new run, before any file is read. A stream that
    stops at any point therefore resumes where it was and never skips data.
    """
    main = tables[0]
    run = None
    if table_kind(spark, main) == "table":
        run = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {main}").collect()}.get(RUN_PROPERTY)
    if run is None:
        run = uuid.uuid4().hex
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        handle(spark.createDataFrame([], spark.read.parquet(source_path(data_dir, name)).schema), -1)
        spark.sql(f"ALTER TABLE {main} SET TBLPROPERTIES ('{RUN_PROPERTY}' = '{run}')")
    return f"{storage_root(spark)}/streams/{job}_{state_suffix(data_dir)}/{run}"


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def append_new_rows(batch: DataFrame, table: str, columns: list[str], key: str) -> None:
    """Append rows of ``batch`` not already in ``table`` (all columns equal).

    Copies inside the batch collapse first; a replayed batch then appends
    nothing, because each row is anti-joined with the table. The table is
    kept bucketed by ``key``, and the anti-join matches on ``key`` with the
    other columns compared NULL-safe as a residual condition, so only the
    batch is shuffled while the table is read bucket by bucket in place.
    ``key`` must never be NULL.
    """
    spark = batch.sparkSession
    rows = batch.select(*columns).dropDuplicates()
    if table_kind(spark, table) != "table":
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        replace_bucketed_table(rows.repartition(buckets, key), table, [key], buckets)
        return
    current = read_table(spark, table)
    others = [c for c in columns if c != key]
    # Written with coalesce so Catalyst keeps them as a residual condition;
    # as NULL-safe equalities they would become join keys and force the
    # table side to be shuffled.
    cond = [rows[key] == current[key]] + [
        F.coalesce(rows[c] == current[c], rows[c].isNull() & current[c].isNull()) for c in others
    ]
    fresh = rows.join(current, cond, "left_anti")
    fresh.write.insertInto(table)
    spark.sql(f"REFRESH TABLE {table}")


def replace_batch_rows(rows: DataFrame, table: str, batch_id: int) -> None:
    """Replace the rows a micro-batch produced, tagged with its id."""
    spark = rows.sparkSession
    tagged = rows.withColumn("_stream_batch", F.lit(batch_id).cast("bigint"))
    if table_kind(spark, table) == "table":
        old = read_table(spark, table)
        tagged = old.where(F.col("_stream_batch") != batch_id).unionByName(tagged.select(*old.columns))
    else:
        ensure_database(spark, table.split(".")[0])
    replace_table(tagged, table)


def appointments_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream appointment deliveries into a current table keyed by id.

    Each micro-batch is upserted (greatest _loaded_at wins, whatever the
    arrival order) by adding its rows to a delta table; one that is replayed
    takes the place of its first delivery. NULL-id rows are set aside.
    """
    tag = state_suffix(data_dir)
    current = f"stream.agenda_medica_{tag}"
    quarantine = f"stream.agenda_medica_quarentena_{tag}"

    def table(session: SparkSession) -> DeltaTable:
        return DeltaTable(session, current, ("id",), ("_loaded_at",), quarantine)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CURRENT_COLUMNS)
        table(batch.sparkSession).create(rows)
        table(batch.sparkSession).merge(rows, F.lit(batch_id))

    kept = [table(spark).log, table(spark).rows]
    ensure_database(spark, "stream")
    checkpoint = checkpoint_for(spark, kept, "appointments_ingest", data_dir, S.APPOINTMENTS, handle)
    run_available(stream_source(spark, data_dir, S.APPOINTMENTS, max_files_per_trigger), handle, checkpoint)
    return table(spark).current()


POSTING_COLUMNS = S.SILVER_COLUMNS[S.POSTINGS] + ["_scrape_run"]


def job_postings_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream scraped postings into silver, each distinct row exactly once."""
    table = f"stream.empregos_jaragua_do_sul_{state_suffix(data_dir)}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, table, POSTING_COLUMNS, "id")

    ensure_database(spark, "stream")
    checkpoint = checkpoint_for(spark, [table], "postings_ingest", data_dir, S.POSTINGS, handle)
    run_available(stream_source(spark, data_dir, S.POSTINGS, max_files_per_trigger), handle, checkpoint)
    return read_table(spark, table).select("id", "nome_da_vaga", "quantidade_vagas", "data_publicada", "created_at", "_scrape_run")


def decoded_records(responses: DataFrame) -> DataFrame:
    recs = api.records(responses)
    return recs.select(
        "response_id",
        "record_no",
        "run_id",
        api.label_value("Row ID").alias("row_id"),
        api.label_value("Nome").alias("nome"),
        api.label_value("Status").alias("status"),
    )


def api_responses_stream_decode(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed API pages into record rows; bad pages to quarantine."""
    tag = state_suffix(data_dir)
    records_table = f"stream.api_registros_{tag}"
    quarantine = f"stream.api_quarentena_{tag}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = api.outcome(F.col("status_code"), F.col("body"))
        append_new_rows(batch.where(reason != "ok").select("response_id", reason.alias("outcome")), quarantine,
                        ["response_id", "outcome"], "response_id")
        append_new_rows(decoded_records(batch), records_table,
                        ["response_id", "record_no", "run_id", "row_id", "nome", "status"], "response_id")

    ensure_database(spark, "stream")
    checkpoint = checkpoint_for(spark, [records_table, quarantine], "api_decode", data_dir, S.API_RESPONSES, handle)
    run_available(stream_source(spark, data_dir, S.API_RESPONSES, max_files_per_trigger), handle, checkpoint)
    return read_table(spark, records_table)


def hourly_window_rows(batch: DataFrame) -> DataFrame:
    """Tumbling one-hour event-time window of each row (``created_at``) and
    whether the row arrived (``_loaded_at``) over 48 hours after it closed."""
    w = F.window("created_at", "1 hour")
    return batch.select("id", "_loaded_at", w.alias("w")).select(
        "id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        (F.unix_micros("_loaded_at") > F.unix_micros("w.end") + F.lit(_LATENESS_MICROS)).alias("late"),
    )


def appointments_hourly_windows(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming one-hour booking windows with a 48-hour lateness allowance.

    A row is too late when it arrives (``_loaded_at``) more than 48 hours
    after its window closes; late rows are counted apart and never enter
    the window's count. State lives in two tables: the distinct (window,
    id) pairs of on-time rows, appended idempotently, and per-batch window
    tallies replaced whole when a batch is replayed.
    """
    tag = state_suffix(data_dir)
    pairs = f"stream.janelas_ids_{tag}"
    tallies = f"stream.janelas_contagens_{tag}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = hourly_window_rows(batch)
        append_new_rows(rows.where(~F.col("late") & F.col("id").isNotNull()), pairs,
                        ["window_start", "window_end", "id"], "id")
        replace_batch_rows(
            rows.groupBy("window_start", "window_end").agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late")
            ),
            tallies,
            batch_id,
        )

    ensure_database(spark, "stream")
    checkpoint = checkpoint_for(spark, [tallies, pairs], "hourly_windows", data_dir, S.APPOINTMENTS, handle)
    run_available(stream_source(spark, data_dir, S.APPOINTMENTS, max_files_per_trigger), handle, checkpoint)
    counts = read_table(spark, tallies).groupBy("window_start", "window_end").agg(F.sum("n_late").alias("n_late"))
    ids = read_table(spark, pairs).groupBy("window_start").agg(F.count(F.lit(1)).alias("n_appointments"))
    return counts.join(ids, "window_start", "left").select(
        "window_start",
        "window_end",
        F.coalesce("n_appointments", F.lit(0).cast("bigint")).alias("n_appointments"),
        F.col("n_late").cast("bigint").alias("n_late"),
    )


# Reference SQL (DuckDB) for the final tables of the jobs above.
APPOINTMENTS_STREAM_INGEST_SQL = CURRENT_APPOINTMENTS_SQL

JOB_POSTINGS_STREAM_INGEST_SQL = """
SELECT id, nome_da_vaga, quantidade_vagas, data_publicada, created_at, _scrape_run FROM (
  SELECT DISTINCT id, nome_da_vaga, nome_da_empresa, data_publicada, numero_de_vagas, quantidade_vagas, senioridade,
         formato_disponibilidade, area_de_atuacao, cidade, regiao, logo_da_empresa, saber_mais, created_at, _scrape_run
  FROM bronze_scraping_empregos_jgua) d
"""

APPOINTMENTS_HOURLY_WINDOWS_SQL = """
WITH r AS (
  SELECT id, epoch_us(created_at) // 3600000000 * 3600000000 AS s,
         epoch_us(_loaded_at) > epoch_us(created_at) // 3600000000 * 3600000000 + 3600000000 + 172800000000 AS late
  FROM bronze_agenda_medica)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 3600000000) AS window_end,
       count(DISTINCT id) FILTER (WHERE NOT late) AS n_appointments, count(*) FILTER (WHERE late) AS n_late
FROM r GROUP BY s
"""

API_RESPONSES_STREAM_DECODE_SQL = f"""
SELECT response_id, record_no, run_id, nullif({json_label_sql('Row ID')}, '') AS row_id,
       nullif({json_label_sql('Nome')}, '') AS nome, nullif({json_label_sql('Status')}, '') AS status
FROM ({API_RECORDS_SQL}) r
"""
