"""People across ids, and their erasure from every layer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from camadas.operators import erasure
from camadas.operators.erasure import create_erasable, erase
from camadas.plans import people

# Made up for the test: tax ids with right check digits, of nobody.
A, B, C = "52998224725", "11144477735", "12345678909"


def _patients(spark, tmp_path, rows):
    schema = (
        "id long, uf string, cpf string, rua string, numero string, bairro string, cidade string, nome string, email string,"
        " telefone string, created_at timestamp, data_nascimento date, _loaded_at timestamp"
    )
    day = dt.datetime(2024, 1, 1)
    full = [(i, None, cpf, rua, None, None, None, nome, mail, None, day, None, day + dt.timedelta(days=n)) for i, n, cpf, nome, mail, rua in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/bronze_cadastro_cliente.parquet")
    return str(tmp_path)


def test_chain_of_ids_is_one_person(spark, tmp_path):
    data = _patients(spark, tmp_path, [
        (1, 0, A, "Ana", "a@x", " "), (2, 1, "529.982.247-25", "ANA", None, "Rua 1"), (2, 5, B, " ", None, None),
        (3, 2, B, "Ana B", "b@x", None), (3, 2, C, "Ana A", "b@x", ""), (4, 9, C[1:], "Z", None, None), (5, 9, "1" * 11, "Eva", None, None),
    ])
    got = {r.person_id: r for r in people.patients_golden_record(spark, data).collect()}
    assert {p: r.n_ids for p, r in got.items()} == {1: 3, 4: 1, 5: 1}
    assert (got[1].nome, got[1].email, got[1].rua, got[1].cpf) == ("Ana B", "b@x", "Rua 1", B)
    assert got[5].cpf is None
    assert dict(spark.table(people.CROSSWALK_TABLE).collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    from camadas.operators import graph

    rounds, real = [], graph._all_stars
    monkeypatch.setattr(graph, "_all_stars", lambda links: rounds.append(1) or real(links))
    nodes = spark.range(300).withColumnRenamed("id", "node")
    edges = spark.range(299).select(((F.col("id") * 7) % 299).alias("src"), ((F.col("id") * 7) % 299 + 1).alias("dst"))
    assert {r.component for r in graph.connected_components(nodes, edges).collect()} == {0}
    assert len(rounds) <= 10


def test_erased_in_every_layer_and_only_once(spark, tmp_path):
    data = _patients(spark, tmp_path, [
        (1, 0, A, "Ana", None, None), (1, 3, None, "Ana", None, None), (2, 1, B, "Eva", None, None), (3, 1, C, "Rui", None, None),
    ])
    asked = spark.createDataFrame([(A,), (C,)], "cpf string")
    assert [r.id for r in people.patients_erasure(spark, data, asked).collect()] == [2]
    tables = people.patient_layers(spark, data)
    assert {layer: {r.id for r in spark.table(t).collect()} for layer, t in tables.items()} == dict.fromkeys(("bronze", "gold", "history"), {2})
    log = spark.table(f"history.apagamentos_{people.state_suffix(data)}")
    lines = log.collect()
    assert sorted(r.n_rows for r in lines) == [3, 3, 3]
    assert not any(secret in str(lines) for secret in (A, C, "Ana", "Rui"))
    people.patients_erasure(spark, data, asked)
    assert log.count() == 3


def test_partitions_without_an_erased_key_keep_their_files(spark):
    table = "t_erase.many"
    create_erasable(spark.range(5000).withColumn("v", F.lit("x")), table, "id", parts=16)
    before = set(spark.table(table).inputFiles())
    keys = spark.createDataFrame([(7,), (7,), (None,), (99_999,)], "id long")
    assert erase(spark, table, keys, "id", "t_erase.log") == 1
    after = set(spark.table(table).inputFiles())
    assert len(before - after) == len(after - before) == 1
    assert spark.table(table).count() == 4999
    assert erase(spark, table, keys, "id", "t_erase.log") == 0


def test_partition_left_empty(spark):
    create_erasable(spark.range(3), "t_erase.few", "id", parts=4)
    assert erase(spark, "t_erase.few", spark.range(3), "id", "t_erase.log_few") == 3
    assert spark.table("t_erase.few").count() == 0
    assert erase(spark, "t_erase.few", spark.range(3), "id", "t_erase.log_few") == 0


def test_erasing_moves_the_keys_and_not_the_rows(spark, monkeypatch):
    plans, write = [], erasure._write
    monkeypatch.setattr(erasure, "_write", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *a))
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, f"v{i}") for i in range(400)], "id long, v string")
    create_erasable(rows.union(rows), "t_erase.moved", "id", parts=16)
    left = rows.union(rows).where("id is null or id not in (3, 11)")
    for key in (3, 11):  # the second one reads what the first has written
        keys = spark.createDataFrame([(key,), (key,), (None,)], "id long")
        assert erase(spark, "t_erase.moved", keys, "id", "t_erase.log_moved") == rows.where(F.col("id") == key).count() * 2
    assert sorted(map(str, spark.table("t_erase.moved").select("id", "v").collect())) == sorted(map(str, left.collect()))
    assert len(plans) == 3
    for plan in plans[1:]:
        assert "hashpartitioning(_erased" in plan and "hashpartitioning(id" not in plan and "hashpartitioning(_part" not in plan
