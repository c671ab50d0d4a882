"""Sinks keep the previous table on failure; contracts and routing rules."""

import pytest
from pyspark.sql import functions as F

from camadas.operators.quality import ContractError, check_contract, contract_schema
from camadas.operators.sinks import (
    append_by_name,
    create_table_if_absent,
    csv_scan,
    csv_stage_write,
    materialize_table,
    route_database,
    truncate_reload,
    typed_table_load,
)
from camadas.plans import models
from camadas.plans import schemas as S
from camadas.sources.bronze import register_source


def test_failed_replace_keeps_previous_table(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    materialize_table(good, "t_sinks.keep")
    bad = good.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="boom"):
        materialize_table(bad, "t_sinks.keep")
    assert sorted(r.id for r in spark.table("t_sinks.keep").collect()) == [1, 2]


def test_table_replace_changes_schema(spark):
    materialize_table(spark.createDataFrame([(1,)], "id bigint"), "t_sinks.schema")
    materialize_table(spark.createDataFrame([("x", 2)], "s string, n int"), "t_sinks.schema")
    assert spark.table("t_sinks.schema").columns == ["s", "n"]


def test_create_reload_append(spark):
    cols = [("id", "bigint"), ("name", "string"), ("n", "bigint")]
    create_table_if_absent(spark, "t_sinks.load", cols)
    assert spark.table("t_sinks.load").count() == 0
    truncate_reload(spark.createDataFrame([("1", "a")], "id string, name string"), "t_sinks.load")
    truncate_reload(spark.createDataFrame([("1", "a")], "id string, name string"), "t_sinks.load")
    rows = spark.table("t_sinks.load").collect()
    assert [(r.id, r.name, r.n) for r in rows] == [(1, "a", None)]
    create_table_if_absent(spark, "t_sinks.load", cols)
    assert spark.table("t_sinks.load").count() == 1
    append_by_name(spark.createDataFrame([(5, 2)], "n bigint, id bigint"), "t_sinks.load")
    assert sorted((r.id, r.n) for r in spark.table("t_sinks.load").collect()) == [(1, None), (2, 5)]
    with pytest.raises(ValueError, match="not in the target"):
        append_by_name(spark.createDataFrame([(1,)], "other bigint"), "t_sinks.load")
    with pytest.raises(Exception):
        truncate_reload(spark.createDataFrame([("x",)], "id string"), "t_sinks.load")
    assert spark.table("t_sinks.load").count() == 2


def test_contract_gate(spark, sf0001):
    gold = models.gold_doctors(spark, sf0001)
    before = gold.count()
    check_contract(gold.select("criado_em", "nome", "id", "area_de_atuacao"), S.DOCTORS_CONTRACT)
    for broken in (
        gold.drop("nome"),
        gold.withColumn("extra", F.lit(1)),
        gold.withColumn("id", F.col("id").cast("string")),
    ):
        with pytest.raises(ContractError):
            materialize_table(check_contract(broken, S.DOCTORS_CONTRACT), "gold.cadastro_medicos")
    assert spark.table("gold.cadastro_medicos").count() == before


def test_strict_postings_build_keeps_previous_table(spark, sf0001):
    prior = spark.createDataFrame([], contract_schema(S.POSTINGS_CONTRACT))
    materialize_table(prior, "gold.empregos_jaragua_do_sul")
    with pytest.raises(Exception, match="unreadable"):
        models.gold_job_postings(spark, sf0001)
    assert spark.table("gold.empregos_jaragua_do_sul").count() == 0


def test_silver_view_follows_source(spark, sf0001, sf001):
    view = models.silver_doctors(spark, sf0001)
    small = view.count()
    register_source(spark, sf001, S.DOCTORS)
    assert spark.table("silver.silver_cadastro_medico").count() > small
    register_source(spark, sf0001, S.DOCTORS)
    assert spark.table("silver.silver_cadastro_medico").count() == small


@pytest.mark.parametrize(
    "kind,path,custom,target,db,rule",
    [
        ("seed", "gold_codes.csv", " bronze ", "dev", "bronze", 1),
        ("model", "gold/logradouro.sql", None, "dev", "ouro", 2),
        ("model", "gold/silver_x.sql", None, "dev", "silver", 3),
        ("model", "gold/x.sql", "mart", "prod", "gold", 4),
        ("model", "example/x.sql", None, "prod", "dw", 5),
        ("model", "example/x.sql", "mart", "prod", "dw_mart", 6),
        ("model", "example/x.sql", "mart", "dev", "dw", 7),
        ("model", "Gold/x.sql", None, "dev", "dw", 5),
    ],
)
def test_routing_rules(kind, path, custom, target, db, rule):
    assert route_database(kind, path, custom, target, "dw") == (db, rule)


def test_typed_load_rejects_null_required(spark):
    df = spark.createDataFrame([(1, 2.345, None)], "id bigint, price double, created_at timestamp")
    materialize_table(spark.createDataFrame([(9, 1.0, None)], "id bigint, price double, created_at timestamp"), "t_sinks.typed")
    with pytest.raises(Exception, match="required column"):
        typed_table_load(df, "t_sinks.typed", {"price": "decimal(12,2)"}, ["created_at"])
    assert spark.table("t_sinks.typed").first().id == 9
    with pytest.raises(Exception, match="does not fit"):
        typed_table_load(spark.createDataFrame([(1, 1e20)], "id bigint, price double"), "t_sinks.typed", {"price": "decimal(12,2)"})


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [("0012", 'não, "talvez"\nsim', "  padded  ", None, "Ação")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = str(tmp_path / "stage")
    csv_stage_write(df.repartition(3), path)
    back = csv_scan(spark, path).collect()
    assert [tuple(r) for r in back] == rows


@pytest.mark.parametrize(
    "kind,path,custom,target,db",
    [
        ("seed", "seeds/codes.csv", " bronze ", "dev", "bronze"),
        ("model", "gold/logradouro.sql", None, "dev", "ouro"),
        ("model", "gold/silver_x.sql", None, "dev", "silver"),
        ("model", "gold/x.sql", "mart", "prod", "gold"),
        ("model", "example/x.sql", None, "prod", "dw"),
        ("model", "example/x.sql", "mart", "prod", "dw_mart"),
        ("model", "example/x.sql", "mart", "dev", "dw"),
    ],
)
def test_routed_publish_reads_back(spark, kind, path, custom, target, db):
    from camadas.operators.sinks import layer_routed_publish

    df = spark.createDataFrame([(1, "x")], "id bigint, v string")
    name = layer_routed_publish(spark, df, "routed_probe", path, "table", target_name=target,
                                default_schema="dw", custom_schema=custom, resource_type=kind)
    assert name == f"{db}.routed_probe"
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "x")]


def test_validation_splits_every_row_once(spark, odd):
    from camadas.plans import appointments

    failing = appointments.appointment_validation(spark, odd).count()
    passed = spark.table(appointments.VALIDATED_TABLE)
    total = spark.read.parquet(f"{odd}/bronze_agenda_medica.parquet").count()
    assert failing + passed.count() == total
    assert passed.columns == spark.read.parquet(f"{odd}/bronze_agenda_medica.parquet").columns


def test_split_publish_handles_an_empty_side(spark):
    from camadas.storage import split_publish

    df = spark.createDataFrame([(1, False), (2, False)], "id bigint, bad boolean")
    split_publish(df, "bad", {True: ("t_sinks.bad_rows", ["id"]), False: ("t_sinks.good_rows", ["id"])})
    assert spark.table("t_sinks.bad_rows").count() == 0
    assert sorted(r.id for r in spark.table("t_sinks.good_rows").collect()) == [1, 2]
