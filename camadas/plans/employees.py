"""Employee registry jobs over landed API responses.

The bronze load (triage -> decode -> label map -> typed table -> one swap),
its tolerant and staged-CSV variants, the per-run history, and the HR views
built on each employee's latest state. Records are decoded inside the JVM;
the driver only sees counts used to decide whether a load may proceed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from camadas.functions.dates import parse_month_first, utc_date
from camadas.functions.text import blank_to_null, name_key, nfc_trim_lower, trim_ws
from camadas.operators.graph import chain_depth, descendant_counts
from camadas.operators.merge import state_suffix
from camadas.operators.projection import cast_to_string, drop_columns, fill_null_cast_int, rename_columns, with_scalars
from camadas.operators.sinks import (
    append_by_name,
    create_table_if_absent,
    conform_to_table,
    csv_stage_replace,
    materialize_table,
    truncate_reload,
)
from camadas.plans import schemas as S
from camadas.plans.reference_sql import trim_ws_sql as _tw
from camadas.sources import api
from camadas.sources.bronze import read_source
from camadas.storage import read_table, table_kind

QUARANTINE_TABLE = "bronze.api_responses_quarantine"
LENIENT_EMPLOYEE_TABLE = "bronze.bronze_cadastro_funcionarios_lenient"
STAGE_TABLE = "staging.cadastro_funcionarios_csv"
HISTORY_TABLE = "bronze.bronze_cadastro_funcionarios_historico"
SYNCED_TABLE = "bronze.bronze_cadastro_funcionarios_sincronizado"


class LoadRejected(RuntimeError):
    """A batch of API responses may not replace the bronze table."""


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, S.API_RESPONSES)


def api_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response labelled ok, http_error, json_error or
    request_error, with its record count when usable."""
    return api.triage(responses(spark, data_dir))


def api_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (response, record, label) of every ok response."""
    return api.fields(api.records(responses(spark, data_dir))).select(
        "response_id", "record_no", "label", "value"
    )


def api_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the API actually sends, with record and response counts."""
    return (
        api.fields(api.records(responses(spark, data_dir)))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("response_id").alias("n_responses"),
            F.min("requested_at").alias("first_seen"),
        )
    )


def _known_labels() -> Column:
    return F.array(*[F.lit(x) for x in S.KNOWN_LABELS])


def api_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift: labels outside the loader's 60 known ones."""
    return (
        api.fields(api.records(responses(spark, data_dir)))
        .where(~F.col("label").isin(S.KNOWN_LABELS))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("requested_at").alias("first_seen"))
    )


def api_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records lacking one of the 43 labels the load maps to a column."""
    mapped = F.array(*[F.lit(x) for x in S.EMPLOYEE_LABELS])
    recs = api.records(responses(spark, data_dir))
    return recs.select(
        "response_id",
        "record_no",
        F.try_element_at("rec", F.lit("Row ID")).alias("row_id"),
        F.explode(F.filter(mapped, lambda lab: ~F.map_contains_key("rec", lab))).alias("label"),
    )


def _validate_batch(resp: DataFrame, recs: DataFrame) -> None:
    """Fail unless every response is ok, every label known and records exist."""
    bad = resp.where(api.outcome(F.col("status_code"), F.col("body")) != "ok").select("response_id", "status_code")
    unknown = F.exists(F.map_keys("rec"), lambda k: ~F.array_contains(_known_labels(), k))
    stats = recs.agg(F.count(F.lit(1)).alias("n"), F.count_if(unknown).alias("n_unknown")).first()
    n_bad = bad.count()
    if n_bad:
        raise LoadRejected(f"{n_bad} response(s) are not usable; the bronze table was not touched")
    if stats.n_unknown:
        raise LoadRejected(f"{stats.n_unknown} record(s) carry labels outside the known set")
    if stats.n == 0:
        raise LoadRejected("the batch holds no records")


TEXT_COLUMNS = ["telefone_2", "data_de_nascimento", "data_aceite", "inicio_da_jornada", "fim_da_jornada"]


def employee_table_frame(recs: DataFrame) -> DataFrame:
    """Records shaped into the typed bronze employee table, step by step.

    One column per known label (blank and absent as NULL), renamed by the
    explicit label map, history and badge labels dropped, phone and dates
    forced to text (never parsed), whole numbers
    parsed (other text as NULL), then matched to the table's 44 columns by name (``cat_pag``,
    which no label feeds, is NULL; a NULL ``quantos`` is 0).
    """
    wide = recs.select(*[api.label_value(label).alias(label) for label in S.KNOWN_LABELS])
    named = rename_columns(wide, S.EMPLOYEE_LABELS)
    kept = drop_columns(named, S.EMPLOYEE_DROPPED_LABELS + [S.STAGED_INDEX_COLUMN])
    texted = cast_to_string(kept, TEXT_COLUMNS)
    numbers = {c: api.whole_number(F.col(c)) for c, t in S.EMPLOYEE_COLUMNS if t == "bigint"}
    counted = fill_null_cast_int(texted.withColumns(numbers), "quantos")
    schema = StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in S.EMPLOYEE_COLUMNS))
    return conform_to_table(counted, schema)


def load_employees(resp: DataFrame, table: str = S.EMPLOYEE_TABLE) -> DataFrame:
    """Full refresh of the bronze employee table from one batch of responses.

    Every response is triaged before the target is touched; a bad page, an
    unknown label or an empty batch fails the load and the table keeps its
    rows. Otherwise the new snapshot replaces all rows in one swap.
    """
    spark = resp.sparkSession
    recs = api.records(resp)
    _validate_batch(resp, recs)
    create_table_if_absent(spark, table, S.EMPLOYEE_COLUMNS)
    return truncate_reload(employee_table_frame(recs), table)


def employees_bronze_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict full refresh of bronze.bronze_cadastro_funcionarios."""
    return load_employees(responses(spark, data_dir))


def employees_bronze_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant full refresh of the bronze employee table from the ok pages.

    Every other page goes to a quarantine table with its reason. The rows are
    also kept, and returned, with the response that each came from.
    """
    resp = responses(spark, data_dir)
    reason = api.outcome(F.col("status_code"), F.col("body"))
    quarantine = resp.where(reason != "ok").select("response_id", reason.alias("reason"))
    materialize_table(quarantine, QUARANTINE_TABLE)
    rows = api.employee_columns(api.records(resp), keep=["response_id"])
    loaded = materialize_table(rows, LENIENT_EMPLOYEE_TABLE)
    create_table_if_absent(spark, S.EMPLOYEE_TABLE, S.EMPLOYEE_COLUMNS)
    truncate_reload(loaded.drop("response_id"), S.EMPLOYEE_TABLE)
    return loaded


def employees_csv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage decoded employee records as headered CSV and read them back as text.

    The stage replaces the previous one; the read-back keeps quotes, commas,
    line breaks, spaces and leading zeros.
    """
    rows = api.employee_columns(api.records(responses(spark, data_dir)), keep=["response_id"], as_text=True)
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    return csv_stage_replace(text, STAGE_TABLE)


def employees_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the responses that the history table lacks, in one append.

    Each data folder has its own history, created once and never emptied, so
    runs stay when the input later holds only newer ones, and a page that lands
    late for a known run is added once.
    """
    table = f"{HISTORY_TABLE}_{state_suffix(data_dir)}"
    recs = api.records(responses(spark, data_dir))
    cols = api.employee_columns(recs, keep=["response_id", "run_id", "requested_at"]).withColumnRenamed("id", "row_id")
    if table_kind(spark, table) != "table":
        materialize_table(spark.createDataFrame([], cols.schema), table)
    held = read_table(spark, table).select("response_id").distinct()
    append_by_name(cols.join(held, "response_id", "left_anti").select(*cols.columns), table)
    return read_table(spark, table).select(
        "run_id", "requested_at", "row_id", "nome", "status", "fim_da_jornada", "quantos"
    )


def latest_employees(resp: DataFrame) -> DataFrame:
    """Per Row ID the record of the ok response with the latest requested_at.

    Columns: row_id, run_id, requested_at, response_id, record_no, rec.
    """
    recs = api.records(resp).withColumn("row_id", F.try_element_at("rec", F.lit("Row ID")))
    w = Window.partitionBy("row_id").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc(), F.col("record_no").desc()
    )
    return (
        recs.where(F.col("row_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def employees_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every employee, leavers included."""
    latest = latest_employees(responses(spark, data_dir))
    return latest.select(
        "row_id",
        "run_id",
        "requested_at",
        api.label_value("Nome").alias("nome"),
        api.label_value("Área").alias("area"),
        api.label_value("Status").alias("status"),
        api.label_value("Fim da Jornada").alias("fim_da_jornada"),
    )


def employees_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level change log between consecutive runs carrying a Row ID."""
    recs = api.records(responses(spark, data_dir)).withColumn("row_id", F.try_element_at("rec", F.lit("Row ID")))
    per_run = Window.partitionBy("row_id", "run_id").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc(), F.col("record_no").desc()
    )
    states = (
        recs.where(F.col("row_id").isNotNull())
        .withColumn("_rn", F.row_number().over(per_run))
        .where("_rn = 1")
        .select("row_id", "run_id", "rec")
    )
    order = Window.partitionBy("row_id").orderBy("run_id")
    paired = states.withColumn("prev", F.lag("rec").over(order)).where(F.col("prev").isNotNull())
    labels = F.array(*[F.lit(label) for label in S.KNOWN_LABELS])
    compared = paired.select("row_id", "run_id", "prev", "rec", F.explode(labels).alias("label")).select(
        "row_id",
        "run_id",
        "label",
        _blank_null(F.try_element_at("prev", F.col("label"))).alias("old_value"),
        _blank_null(F.try_element_at("rec", F.col("label"))).alias("new_value"),
    )
    return compared.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _blank_null(v: Column) -> Column:
    return F.when(v != "", v)


def _has_left(rec_fim: Column, status: Column) -> Column:
    return (rec_fim.isNotNull() & (trim_ws(rec_fim) != "")) | (F.coalesce(F.lower(trim_ws(status)) == "desligado", F.lit(False)))


def employees_headcount_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and departed employees per area, from the latest state."""
    latest = latest_employees(responses(spark, data_dir))
    area = blank_to_null(nfc_trim_lower(F.try_element_at("rec", F.lit("Área"))))
    left = _has_left(F.try_element_at("rec", F.lit("Fim da Jornada")), F.try_element_at("rec", F.lit("Status")))
    return (
        latest.select(area.alias("area"), left.alias("left"))
        .groupBy("area")
        .agg(F.count_if(~F.col("left")).alias("n_active"), F.count_if("left").alias("n_left"))
    )


def employees_monthly_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per month from the month-first end dates of the latest state."""
    latest = latest_employees(responses(spark, data_dir))
    fim = F.try_element_at("rec", F.lit("Fim da Jornada"))
    exited = latest.where(fim.isNotNull() & (trim_ws(fim) != ""))
    return (
        exited.select(F.trunc(parse_month_first(trim_ws(fim)), "month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_exits"))
    )


def employees_tenure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose stated days in the company disagree with their dates."""
    latest = latest_employees(responses(spark, data_dir))
    start = parse_month_first(trim_ws(F.try_element_at("rec", F.lit("Início da Jornada"))))
    fim_text = F.try_element_at("rec", F.lit("Fim da Jornada"))
    asked = utc_date(F.col("requested_at"))
    fim = parse_month_first(trim_ws(fim_text))
    end = F.when(fim_text.isNull() | (trim_ws(fim_text) == ""), asked).when(fim.isNotNull(), F.least(fim, asked))
    computed = F.datediff(end, start).cast("bigint")
    stated = api.whole_number(api.label_value("QuantidadeDias"))
    out = latest.select("row_id", stated.alias("stated_days"), computed.alias("computed_days"))
    return out.where(
        F.col("computed_days").isNull() | F.col("stated_days").isNull() | (F.col("computed_days") != F.col("stated_days"))
    )



def employees_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the share of employees who stay beyond each length of service.

    People still employed count as at risk up to their present tenure and never
    as leavers (the Kaplan-Meier estimate). Employees are counted per area and
    tenure first; the running totals then go over days, not people.
    """
    resp = responses(spark, data_dir)
    latest = latest_employees(resp)
    as_of = api.ok_responses(resp).agg(utc_date(F.max("requested_at")).alias("as_of"))
    start = parse_month_first(trim_ws(F.try_element_at("rec", F.lit("Início da Jornada"))))
    end = parse_month_first(trim_ws(F.try_element_at("rec", F.lit("Fim da Jornada"))))
    dated = with_scalars(latest.select(api.label_value("Área").alias("area"), start.alias("start"), end.alias("end")), as_of)
    gone = F.coalesce(F.col("end") <= F.col("as_of"), F.lit(False))
    per_day = (
        dated.select("area", gone.alias("gone"), F.datediff(F.when(gone, F.col("end")).otherwise(F.col("as_of")), "start").cast("bigint").alias("tenure_days"))
        .where(F.col("tenure_days") >= 0)
        .groupBy("area", "tenure_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("n_exits"))
    )
    longer = Window.partitionBy("area").orderBy(F.desc("tenure_days"))
    shorter = Window.partitionBy("area").orderBy("tenure_days")
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(longer)).where(F.col("n_exits") > 0)
    return at_risk.select(
        "area", "tenure_days", "n_at_risk", "n_exits", F.product(1 - F.col("n_exits") / F.col("n_at_risk")).over(shorter).alias("survival")
    )


def api_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of each fetch run that must be requested again.

    The largest page that landed says how many pages a run has; a page is due
    again when none of its responses was usable, or when none landed at all.
    """
    run = ["app_id", "table_name", "run_id"]
    outcome = api.outcome(F.col("status_code"), F.col("body"))
    landed = responses(spark, data_dir).groupBy(*run, "page").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(outcome == "ok").alias("done"),
        F.max_by(outcome, F.struct("requested_at", "response_id")).alias("reason"),
    )
    due = landed.groupBy(*run).agg(F.max("page").alias("last")).where(F.col("last") > 0).select(
        *run, F.explode(F.sequence(F.lit(1), F.col("last"))).alias("page")
    )
    return due.join(landed, [*run, "page"], "left").where(~F.coalesce("done", F.lit(False))).select(
        *run, F.col("page").cast("int"), F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("reason", F.lit("missing")).alias("reason")
    )


def registry_sync(resp: DataFrame, table: str = SYNCED_TABLE) -> DataFrame:
    """Replace ``table`` with everyone the registry ever held, the deleted ones marked.

    Only a run in which every page came through can show that somebody is gone:
    ``deleted_run`` is the first such run after ``last_run``, the last one that
    held the person. Whoever only failed runs lack is 'unconfirmed'. The other
    columns hold the person's last record. Records without a Row ID are left out.
    """
    source = ["app_id", "table_name"]
    ok = api.outcome(F.col("status_code"), F.col("body")) == "ok"
    pages = resp.groupBy(*source, "run_id", "page").agg(F.bool_or(ok).alias("ok"))
    complete = F.count_if(F.col("ok") & (F.col("page") > 0)) >= F.max("page")
    runs = pages.groupBy(*source, "run_id").agg(complete.alias("complete"))
    every = Window.partitionBy(*source)
    later = every.orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    judged = runs.select(
        *source, F.col("run_id").alias("last_run"), F.max("run_id").over(every).alias("newest_run"),
        F.min(F.when(F.col("complete"), F.col("run_id"))).over(later).alias("deleted_run"),
    )
    newest = Window.partitionBy(*source, "row_id").orderBy(*[F.desc(c) for c in ("last_run", "requested_at", "response_id", "record_no")])
    people = (
        api.records(resp, keep=source).withColumnRenamed("run_id", "last_run")
        .withColumn("row_id", F.try_element_at("rec", F.lit("Row ID"))).where(trim_ws(F.col("row_id")) != "")
        .withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    )
    state = F.when(F.col("last_run") == F.col("newest_run"), "present").when(F.col("deleted_run").isNotNull(), "deleted").otherwise("unconfirmed")
    marked = people.join(judged, [*source, "last_run"]).withColumn("state", state)
    return materialize_table(api.employee_columns(marked, keep=[*source, "row_id", "last_run", "deleted_run", "state"]), table)


def employees_registry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee whether the registry still holds them, by its complete runs."""
    return sync_states(responses(spark, data_dir))


def sync_states(resp: DataFrame) -> DataFrame:
    """Sync the employee table with these responses; returns who is present, deleted or unconfirmed."""
    return registry_sync(resp).select("app_id", "table_name", "row_id", "last_run", "deleted_run", "state")


def _name_links(latest: DataFrame, label: str) -> DataFrame:
    """(node, parent): each latest employee and the employee its ``label``
    names, when exactly one latest employee has that name key and it is not
    the employee itself."""
    people = latest.select("row_id", name_key(F.try_element_at("rec", F.lit("Nome"))).alias("k"))
    unique = (
        people.where(F.col("k").isNotNull() & (F.col("k") != ""))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("target"))
        .where(F.col("n") == 1)
        .select("k", "target")
    )
    refs = latest.select("row_id", name_key(F.try_element_at("rec", F.lit(label))).alias("k"))
    return refs.join(unique, "k", "left").select(
        F.col("row_id").alias("node"),
        F.when(F.col("target") != F.col("row_id"), F.col("target")).alias("parent"),
    )


def employees_management_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of each employee under its chain of managers, and the top."""
    links = _name_links(latest_employees(responses(spark, data_dir)), "Gerente")
    return chain_depth(links).select(F.col("node").alias("row_id"), "depth", F.col("top").alias("top_row_id"))


def employees_referral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleagues each employee referred directly and through referral chains."""
    links = _name_links(latest_employees(responses(spark, data_dir)), "Indicado Por")
    return descendant_counts(links).select(F.col("node").alias("row_id"), "direct", "total")


# Reference SQL (DuckDB) for the jobs above, used by the test suite.
_OK = (
    "status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'"
)

API_RESPONSE_TRIAGE_SQL = f"""
SELECT response_id, run_id, status_code,
  CASE WHEN status_code IS NULL THEN 'request_error' WHEN status_code <> 200 THEN 'http_error'
       WHEN {_OK} THEN 'ok' ELSE 'json_error' END AS outcome,
  CASE WHEN {_OK} THEN CAST(json_array_length(body) AS BIGINT) END AS n_records
FROM api_responses
"""

API_RECORDS_SQL = f"""
SELECT response_id, run_id, requested_at, CAST(i + 1 AS BIGINT) AS record_no,
       json_extract(body, '$[' || i || ']') AS rec
FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM api_responses WHERE {_OK}) x
"""

_FIELDS = f"""
SELECT response_id, run_id, requested_at, record_no, label,
       json_extract_string(rec, '$."' || replace(label, '"', '\\"') || '"') AS value
FROM (SELECT *, unnest(json_keys(rec)) AS label FROM ({API_RECORDS_SQL}) r) f
"""

API_RECORDS_DECODE_SQL = f"SELECT response_id, record_no, label, value FROM ({_FIELDS}) f"

API_FIELD_DISCOVERY_SQL = f"""
SELECT label, count(*) AS n_records, count(DISTINCT response_id) AS n_responses, min(requested_at) AS first_seen
FROM ({_FIELDS}) f GROUP BY label
"""

_KNOWN = ", ".join("'" + x.replace("'", "''") + "'" for x in S.KNOWN_LABELS)
_MAPPED = ", ".join("'" + x.replace("'", "''") + "'" for x in S.EMPLOYEE_LABELS)

API_UNKNOWN_LABELS_SQL = f"""
SELECT label, count(*) AS n_records, min(requested_at) AS first_seen
FROM ({_FIELDS}) f WHERE label NOT IN ({_KNOWN}) GROUP BY label
"""

API_MISSING_LABELS_SQL = f"""
SELECT response_id, record_no, json_extract_string(rec, '$."Row ID"') AS row_id, m.label
FROM ({API_RECORDS_SQL}) r, (SELECT unnest([{_MAPPED}]) AS label) m
WHERE NOT list_contains(json_keys(rec), m.label)
"""


def json_label_sql(label: str, rec: str = "rec") -> str:
    """DuckDB text of a record's value under ``label`` (NULL when absent)."""
    return f"json_extract_string({rec}, '$.\"{label}\"')"


_LATEST = f"""
SELECT * FROM (
  SELECT *, {json_label_sql('Row ID')} AS row_id,
         row_number() OVER (PARTITION BY {json_label_sql('Row ID')} ORDER BY requested_at DESC, response_id DESC, record_no DESC) AS _rn
  FROM ({API_RECORDS_SQL}) r) x
WHERE _rn = 1 AND row_id IS NOT NULL
"""

EMPLOYEES_LATEST_STATE_SQL = f"""
SELECT row_id, run_id, requested_at, nullif({json_label_sql('Nome')}, '') AS nome, nullif({json_label_sql('Área')}, '') AS area,
       nullif({json_label_sql('Status')}, '') AS status, nullif({json_label_sql('Fim da Jornada')}, '') AS fim_da_jornada
FROM ({_LATEST}) l
"""

_AREA = f"nullif({_tw('lower(nfc_normalize(' + json_label_sql('Área') + '))')}, '')"
_FIM = _tw(json_label_sql("Fim da Jornada"))
_LEFT = f"(coalesce({_FIM}, '') <> '' OR coalesce(lower({_tw(json_label_sql('Status'))}) = 'desligado', false))"

EMPLOYEES_HEADCOUNT_BY_AREA_SQL = f"""
SELECT {_AREA} AS area, count(*) FILTER (WHERE NOT {_LEFT}) AS n_active, count(*) FILTER (WHERE {_LEFT}) AS n_left
FROM ({_LATEST}) l GROUP BY 1
"""


def _mdy(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
    )


EMPLOYEES_MONTHLY_EXITS_SQL = f"""
SELECT CAST(date_trunc('month', {_mdy(_FIM)}) AS DATE) AS month, count(*) AS n_exits
FROM ({_LATEST}) l WHERE coalesce({_FIM}, '') <> '' GROUP BY 1
"""

EMPLOYEES_TENURE_CHECK_SQL = f"""
SELECT row_id, stated_days, computed_days FROM (
  SELECT row_id,
    CAST(trunc(TRY_CAST(trim(nullif({json_label_sql('QuantidadeDias')}, '')) AS DECIMAL(38, 9))) AS BIGINT) AS stated_days,
    CAST(CASE WHEN coalesce({_FIM}, '') = '' THEN CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
              WHEN {_mdy(_FIM)} IS NOT NULL THEN least({_mdy(_FIM)}, CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) END
         - {_mdy(_tw(json_label_sql('Início da Jornada')))} AS BIGINT) AS computed_days
  FROM ({_LATEST}) l) x
WHERE computed_days IS NULL OR stated_days IS NULL OR computed_days <> stated_days
"""

_STATES = f"""
SELECT row_id, run_id, rec FROM (
  SELECT *, {json_label_sql('Row ID')} AS row_id,
         row_number() OVER (PARTITION BY {json_label_sql('Row ID')}, run_id
                            ORDER BY requested_at DESC, response_id DESC, record_no DESC) AS _rn
  FROM ({API_RECORDS_SQL}) r) x
WHERE _rn = 1 AND row_id IS NOT NULL
"""

EMPLOYEES_FIELD_CHANGES_SQL = f"""
WITH p AS (SELECT row_id, run_id, rec, lag(rec) OVER (PARTITION BY row_id ORDER BY run_id) AS prev FROM ({_STATES}) s),
c AS (SELECT row_id, run_id, k.label,
             nullif(json_extract_string(prev, '$."' || replace(k.label, '"', '\\"') || '"'), '') AS old_value,
             nullif(json_extract_string(rec, '$."' || replace(k.label, '"', '\\"') || '"'), '') AS new_value
      FROM p, (SELECT unnest([{_KNOWN}]) AS label) k WHERE prev IS NOT NULL)
SELECT row_id, run_id, label, old_value, new_value FROM c WHERE old_value IS DISTINCT FROM new_value
"""


def _employee_select_sql(as_text: bool = False, rename: dict[str, str] | None = None) -> str:
    by_column = {col: label for label, col in S.EMPLOYEE_LABELS.items()}
    rename = rename or {}
    parts = []
    for name, dtype in S.EMPLOYEE_COLUMNS:
        label = by_column.get(name)
        value = f"nullif({json_label_sql(label)}, '')" if label else "CAST(NULL AS VARCHAR)"
        if dtype == "bigint" and not as_text:
            value = f"CAST(trunc(TRY_CAST(trim({value}) AS DECIMAL(38, 9))) AS BIGINT)"
            if name == "quantos":
                value = f"coalesce({value}, 0)"
        parts.append(f'{value} AS "{rename.get(name, name)}"')
    return ", ".join(parts)


EMPLOYEES_BRONZE_LOAD_QUARANTINE_SQL = f"SELECT response_id, {_employee_select_sql()} FROM ({API_RECORDS_SQL}) r"

EMPLOYEES_CSV_STAGE_SQL = (
    f"SELECT CAST(response_id AS VARCHAR) AS response_id, {_employee_select_sql(as_text=True)} FROM ({API_RECORDS_SQL}) r"
)

EMPLOYEES_HISTORY_APPEND_SQL = f"""
SELECT run_id, requested_at, row_id, nome, status, fim_da_jornada, quantos FROM (
  SELECT run_id, requested_at, {_employee_select_sql(rename={"id": "row_id"})} FROM ({API_RECORDS_SQL}) r) x
"""

_TENURES = f"""
SELECT area, gone, CAST((CASE WHEN gone THEN fim ELSE as_of END) - start AS BIGINT) AS tenure FROM (
  SELECT *, coalesce(fim <= as_of, false) AS gone FROM (
    SELECT nullif({json_label_sql('Área')}, '') AS area, {_mdy(_tw(json_label_sql('Início da Jornada')))} AS start, {_mdy(_FIM)} AS fim,
      (SELECT CAST(max(requested_at) AT TIME ZONE 'UTC' AS DATE) FROM api_responses WHERE {_OK}) AS as_of
    FROM ({_LATEST}) l) a) b
"""

EMPLOYEES_RETENTION_CURVE_SQL = f"""
WITH t AS (SELECT * FROM ({_TENURES}) x WHERE tenure >= 0),
c AS (SELECT e.area, e.tenure, (SELECT count(*) FROM t WHERE t.area IS NOT DISTINCT FROM e.area AND t.tenure >= e.tenure) AS at_risk, count(*) AS exits
      FROM t e WHERE e.gone GROUP BY 1, 2)
SELECT area, tenure AS tenure_days, at_risk AS n_at_risk, exits AS n_exits,
       product(1 - exits / at_risk) OVER (PARTITION BY area ORDER BY tenure) AS survival
FROM c
"""

API_REFETCH_PLAN_SQL = f"""
WITH r AS (SELECT *, CASE WHEN status_code IS NULL THEN 'request_error' WHEN status_code <> 200 THEN 'http_error' WHEN {_OK} THEN 'ok' ELSE 'json_error' END AS o FROM api_responses),
due AS (SELECT app_id, table_name, run_id, unnest(range(1, max(page) + 1)) AS page FROM r GROUP BY 1, 2, 3)
SELECT d.app_id, d.table_name, d.run_id, CAST(d.page AS INTEGER) AS page, count(r.response_id) AS attempts,
       coalesce(arg_max(r.o, {{'a': r.requested_at, 'b': r.response_id}}), 'missing') AS reason
FROM due d LEFT JOIN r ON r.app_id = d.app_id AND r.table_name = d.table_name AND r.run_id = d.run_id AND r.page = d.page
GROUP BY d.app_id, d.table_name, d.run_id, d.page HAVING NOT coalesce(bool_or(r.o = 'ok'), false)
"""


def registry_sync_sql(held: str = "true") -> str:
    """The sync over the records for which ``held`` is true."""
    return f"""
WITH runs AS (SELECT app_id, table_name, run_id, count(DISTINCT CASE WHEN page > 0 AND {_OK} THEN page END) >= max(page) AS complete
              FROM api_responses GROUP BY ALL),
seen AS (SELECT a.app_id, a.table_name, {json_label_sql('Row ID')} AS row_id, max(r.run_id) AS last_run
         FROM ({API_RECORDS_SQL}) r JOIN api_responses a ON a.response_id = r.response_id
         WHERE {_tw(json_label_sql('Row ID'))} <> '' AND {held} GROUP BY ALL),
later AS (SELECT s.*, max(u.run_id) AS newest, min(u.run_id) FILTER (WHERE u.complete AND u.run_id > s.last_run) AS deleted_run
          FROM seen s JOIN runs u ON u.app_id = s.app_id AND u.table_name = s.table_name GROUP BY ALL)
SELECT app_id, table_name, row_id, last_run, deleted_run,
       CASE WHEN last_run = newest THEN 'present' WHEN deleted_run IS NOT NULL THEN 'deleted' ELSE 'unconfirmed' END AS state
FROM later
"""


EMPLOYEES_REGISTRY_SYNC_SQL = registry_sync_sql()
