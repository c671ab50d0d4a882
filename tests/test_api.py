"""Employee API decoding and loads on small made-up responses."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from camadas.plans import employees
from camadas.plans import schemas as S
from camadas.sources import api

SCHEMA = "response_id bigint, app_id string, table_name string, run_id bigint, page int, requested_at timestamp, status_code int, body string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _record(row_id, **extra):
    # Made-up employee record for the test; every label the load maps is present.
    rec = {label: "" for label in S.EMPLOYEE_LABELS}
    rec.update({"_RowNumber": "2", "Row ID": row_id, "Nome": "Ana", "CPF": "00012345678", "Quantos?": ""})
    rec.update(extra)
    return rec


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "app", "Funcionarios", run, 1, T0 + dt.timedelta(days=run), status, body) for i, (run, status, body) in enumerate(rows)],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "status,body,outcome,n",
    [
        (200, '[{"Nome":"a"}]', "ok", 1),
        (200, "[]", "ok", 0),
        (200, "<html>", "json_error", None),
        (200, "", "json_error", None),
        (200, '[{"Nome":"a"', "json_error", None),
        (200, '{"err":"x"}', "json_error", None),
        (200, None, "json_error", None),
        (204, "[]", "http_error", None),
        (403, "x", "http_error", None),
        (500, None, "http_error", None),
        (None, None, "request_error", None),
    ],
)
def test_triage(spark, status, body, outcome, n):
    r = api.triage(_responses(spark, [(1, status, body)])).first()
    assert (r.outcome, r.n_records) == (outcome, n)


def test_decode_keeps_values_as_sent(spark):
    body = json.dumps([{"Nome": "José \"Zé\"\nSilva", "CPF": "000123", "Vazio": "", "Nulo": None}, {"Nome": "b"}])
    fields = api.fields(api.records(_responses(spark, [(1, 200, body)]))).collect()
    got = {(r.record_no, r.label): r.value for r in fields}
    assert got == {(1, "Nome"): 'José "Zé"\nSilva', (1, "CPF"): "000123", (1, "Vazio"): "", (1, "Nulo"): None, (2, "Nome"): "b"}


def test_employee_columns_types_and_blanks(spark):
    body = json.dumps([_record("r1", **{"Quantos?": "2.0", "Idade": "35", "Telefone 2": "0047"})])
    df = api.employee_columns(api.records(_responses(spark, [(1, 200, body)])))
    r = df.first()
    assert df.columns == [c for c, _ in S.EMPLOYEE_COLUMNS]
    assert (r["index"], r.id, r.quantos, r.idade, r.telefone_2, r.cpf, r.cat_pag, r.email) == (2, "r1", 2, 35, "0047", "00012345678", None, None)


def test_reload_refuses_bad_batches_and_keeps_rows(spark):
    good = json.dumps([_record("r1"), _record("r2")])
    table = "t_api.funcionarios"
    employees.load_employees(_responses(spark, [(1, 200, good)]), table)
    employees.load_employees(_responses(spark, [(1, 200, good)]), table)
    assert spark.table(table).count() == 2
    for rows in (
        [(1, 200, good), (1, 500, None)],
        [(1, 200, json.dumps([_record("r3", Surpresa="x")]))],
        [(1, 200, "[]")],
    ):
        with pytest.raises(employees.LoadRejected):
            employees.load_employees(_responses(spark, rows), table)
        assert sorted(r.id for r in spark.table(table).collect()) == ["r1", "r2"]


def test_latest_state_picks_newest_response(spark):
    old = json.dumps([_record("r1", Status="Ativo")])
    new = json.dumps([_record("r1", Status="Desligado")])
    latest = employees.latest_employees(_responses(spark, [(2, 200, new), (1, 200, old)]))
    assert latest.select(api.label_value("Status").alias("s")).first().s == "Desligado"


def test_operator_chain_equals_direct_mapping(spark, odd, sf001):
    for data in (odd, sf001):
        recs = api.records(spark.read.parquet(f"{data}/api_responses.parquet"))
        chained = employees.employee_table_frame(recs)
        direct = api.employee_columns(recs)
        assert chained.schema.simpleString() == direct.schema.simpleString()
        assert chained.exceptAll(direct).count() == 0 and direct.exceptAll(chained).count() == 0


def test_pages_are_judged_as_whole_texts(spark):
    """White space may surround an array, other text may not; a stray element costs only itself."""
    bodies = ['[{"a":"1"}]\n', '[{"a":"1"}] junk]', '[{"a":"1"}]}', '[{"a":"1"}]]', '[{"a":"1"},2]', "[]", '{"a":"1"}', "[1", None]
    pages = spark.createDataFrame(
        [(i, 1, 200, b) for i, b in enumerate(bodies)], "response_id long, run_id long, status_code int, body string"
    ).withColumn("requested_at", F.current_timestamp())
    found = [r.outcome for r in api.triage(pages).orderBy("response_id").collect()]
    assert found == ["ok", "json_error", "json_error", "json_error", "ok", "ok", "json_error", "json_error", "json_error"]
    assert sorted((r.response_id, r.rec["a"]) for r in api.records(pages).collect()) == [(0, "1"), (4, "1")]
