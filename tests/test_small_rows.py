"""Rows of the plain projections, the starter models and the freshness bounds,
and what a second load, stage or schema does to a table."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from camadas.operators.projection import filter_equals, select_columns, union_all
from camadas.operators.quality import source_freshness
from camadas.operators.sinks import csv_stage_replace
from camadas.plans import appointments, employees, models
from camadas.storage import point_table_at, replace_table


def test_projections(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, "a")], "id int, v string")
    assert select_columns(df, ["v", "id"]).columns == ["v", "id"]
    with pytest.raises(ValueError, match="absent"):
        select_columns(df, ["absent"])
    assert [tuple(r) for r in filter_equals(df, "id", 1).collect()] == [(1, "a"), (1, "a")]
    assert sorted(r.v for r in union_all(df, df.select("id", F.upper("v"))).collect()) == ["A", "A", "B", "a", "a", "b"]


def test_starter_models(spark):
    assert sorted((r.id for r in models.starter_first(spark).collect()), key=str) == [1, None]
    assert [r.id for r in models.starter_filtered(spark).collect()] == [1]


@pytest.mark.parametrize(("age", "status"), [
    (dt.timedelta(hours=24), "pass"), (dt.timedelta(hours=24, microseconds=1), "warn"),
    (dt.timedelta(hours=48), "warn"), (dt.timedelta(hours=48, microseconds=1), "error"),
])
def test_freshness_bounds(spark, age, status):
    now = dt.datetime(2024, 5, 2, 12, tzinfo=dt.UTC)
    source = spark.createDataFrame([(now - age,), (now - age * 2,)], "t timestamp")
    assert source_freshness({"s": source}, {"s": "t"}, now).first().status == status


def test_second_stage_replaces_the_first(spark):
    first = spark.createDataFrame([("1", 'say "x",\n 007 ', None)], "id string, v string, w string")
    assert [tuple(r) for r in csv_stage_replace(first, "t_small.stage").collect()] == [("1", 'say "x",\n 007 ', None)]
    second = first.select(F.lit("2").alias("id"), "v", "w")
    assert [r.id for r in csv_stage_replace(second, "t_small.stage").collect()] == ["2"]
    assert csv_stage_replace(second.select("v"), "t_small.stage").columns == ["v"]


def test_refused_schema_leaves_the_old_table(spark):
    replace_table(spark.range(3), "t_small.kept")
    with pytest.raises(Exception):
        point_table_at(spark, "t_small.kept", "/nowhere", "`a` INT, `a` INT")
    assert spark.table("t_small.kept").count() == 3
    assert replace_table(spark.range(2).withColumn("v", F.lit(1)), "t_small.kept").columns == ["id", "v"]
    assert spark.table("t_small.kept").count() == 2


def test_late_page_of_a_known_run_is_appended_once(spark, tmp_path):
    def land(name, *pages):
        # Made-up records of nobody.
        rows = [(n, "app", "t", 1, n, dt.datetime(2024, 1, n), 200, json.dumps([{"Row ID": f"r{n}", "Quantos?": "many"}])) for n in pages]
        schema = "response_id long, app_id string, table_name string, run_id long, page int, requested_at timestamp, status_code int, body string"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/api_responses.parquet/{name}")

    def history():
        read = employees.employees_history_append(spark, str(tmp_path)).collect()
        return sorted((r.row_id, r.quantos) for r in read)

    land("load=1", 1, 2)
    assert history() == [("r1", 0), ("r2", 0)]
    land("load=2", 3)
    for _ in range(2):
        assert history() == [("r1", 0), ("r2", 0), ("r3", 0)]


def test_names_are_normalized_after_their_rows_are_summed(spark, odd):
    plan = appointments.appointments_by_doctor(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.rindex("Aggregate [nome_medico")
