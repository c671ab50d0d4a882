"""Gold tables built day by day: counts, resuming, late rows of a day, failures and contracts."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from camadas.operators.merge import state_suffix
from camadas.plans import daily_build
from camadas.plans import schemas as S

# Made-up rows: id, price, description, doctor, scheduled, created, loaded (day, hour).
COLUMNS = "id long, price double, description string, nome_medico string, data_agendada timestamp, created_at timestamp, _loaded_at timestamp"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.UTC)


def booking(key, price, day, hour=0):
    return key, price, "visit", "Dr. A", at(20), at(1), at(day, hour)


@pytest.fixture
def land(spark, sf0001, tmp_path):
    for name in (S.PATIENTS, S.DOCTORS, S.POSTINGS):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")

    def write(*rows):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{S.APPOINTMENTS}.parquet")
        return str(tmp_path)

    return write


def report(df):
    return sorted((r.load_day.day, r.n_inserted, r.n_updated, r.n_unchanged, r.n_total) for r in df.collect())


def gold(spark, data, relation="agenda_medica"):
    return spark.table(f"{daily_build.DATABASE}.{relation}_{state_suffix(data)}")


def test_days_resume_and_late_rows_count_once(spark, land):
    data = land(
        booking(1, 0.0, 1), booking(2, 5.0, 1, 1), booking(2, 6.0, 1, 2), booking(None, 1.0, 2),
        booking(1, -0.0, 3), booking(2, None, 3), booking(3, 1.0, 3),
    )
    first = [(1, 2, 0, 0, 2), (2, 0, 0, 0, 2)]
    assert report(daily_build.warehouse_incremental_build(spark, data, until=dt.date(2024, 1, 2))) == first
    assert {r.id: r.preco for r in gold(spark, data).collect()} == {1: 0.0, 2: 6.0}
    for _ in range(2):
        assert report(daily_build.warehouse_incremental_build(spark, data)) == [*first, (3, 1, 1, 1, 3)]
    land(booking(4, 1.0, 3, 23), booking(3, 2.0, 4))
    assert report(daily_build.warehouse_incremental_build(spark, data)) == [*first, (3, 2, 1, 1, 4), (4, 0, 1, 0, 4)]
    assert {r.id: r.preco for r in gold(spark, data).collect()} == {1: 0.0, 2: None, 3: 2.0, 4: 1.0}
    assert gold(spark, data).columns == [name for _, name in S.GOLD_APPOINTMENTS]


def test_failed_run_changes_no_table(spark, land, monkeypatch):
    data = land(booking(1, 1.0, 1))
    daily_build.warehouse_incremental_build(spark, data)
    land(booking(2, 1.0, 2))
    rows = daily_build.gold_rows

    def failing(bronze, relation):
        found = rows(bronze, relation)
        if relation != "empregos_jaragua_do_sul":
            return found
        lost = spark.range(1).select(*[F.raise_error(F.lit("lost")).cast(f.dataType).alias(f.name) for f in found.schema])
        return found.unionByName(lost)

    monkeypatch.setattr(daily_build, "gold_rows", failing)
    with pytest.raises(PySparkException):
        daily_build.warehouse_incremental_build(spark, data)
    assert [r.id for r in gold(spark, data).collect()] == [1]
    monkeypatch.undo()
    assert report(daily_build.warehouse_incremental_build(spark, data)) == [(1, 1, 0, 0, 1), (2, 1, 0, 0, 2)]


def test_contract_breach_stops_the_run(spark, sf0001):
    patients = spark.read.parquet(f"{sf0001}/{S.PATIENTS}.parquet").withColumn("cpf", F.lit(1))
    with pytest.raises(Exception, match="cpf"):
        daily_build.gold_rows(patients, "cadastro_cliente")
