"""As-of joins against a search per fact, and the clinic's dimensional model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from camadas.operators.quality import check_reference
from camadas.operators.temporal import as_of_join
from camadas.plans import star_schema


@pytest.mark.parametrize("first", [False, True])
def test_as_of_join_equals_a_search_per_fact(spark, first):
    rng = random.Random(4)
    versions = [(rng.randrange(6), rng.randrange(20), rng.choice(["a", "b", None])) for _ in range(40)] + [(None, 1, "x")]
    facts = [(i, rng.choice([*range(8), None]), rng.choice([*range(-2, 22), None])) for i in range(300)]

    def value(key, at):
        own = sorted(((s, v is not None, v or "", v) for k, s, v in versions if k == key and k is not None))
        past = [o for o in own if at is not None and o[0] <= at]
        if not past and first and own and at is not None:
            past = [o for o in own if o[0] == own[0][0]]
        return past[-1][3] if past else None

    got = as_of_join(
        spark.createDataFrame(facts, "n int, k int, at int"), spark.createDataFrame(versions, "k int, since int, v string"),
        "k", "at", "since", ["v"], first_if_earlier=first,
    )
    assert sorted(got.select("n", "v").collect()) == [(n, value(k, at)) for n, k, at in facts]


def _clinic(spark, tmp_path):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    doctors = [(1, "Dra. Ana", "Cardio", day(0), day(0)), (1, "Dra. Ana", "Neuro", day(0), day(10)), (2, "Rui", "Pele", day(0), day(0)), (3, "RUI ", None, day(0), day(9))]
    spark.createDataFrame(doctors, "id long, nome string, area_atuacao string, created_at timestamp, _loaded_at timestamp").write.parquet(
        f"{tmp_path}/bronze_cadastro_profissional.parquet")
    booked = [(10, "dra.  ana", 5), (11, "DRA. ANA", 10), (12, "Rui", 1), (13, None, 1), (14, "Bia", 1)]
    rows = [(i, 1.0, "x", name, (day(n) + dt.timedelta(days=40)).date(), day(n), 1, day(n)) for i, name, n in booked]
    spark.createDataFrame(
        rows, "id long, price double, description string, nome_medico string, data_agendada date, created_at timestamp, _batch_id long, _loaded_at timestamp"
    ).write.parquet(f"{tmp_path}/bronze_agenda_medica.parquet")
    return str(tmp_path)


def test_specialty_at_booking_time(spark, tmp_path):
    fact = star_schema.clinic_star_schema(spark, _clinic(spark, tmp_path))
    assert {r.id: (r.doctor_id, r.match, r.specialty) for r in fact.collect()} == {
        10: (1, "matched", "cardio"), 11: (1, "matched", "neuro"), 12: (None, "ambiguous", None),
        13: (None, "unmatched", None), 14: (None, "unmatched", None),
    }
    days = {r.day for r in spark.table(star_schema.CALENDAR_DIMENSION).collect()}
    scheduled = {r.data_agendada for r in fact.collect()}
    assert scheduled <= days and len(days) == (max(scheduled) - min(scheduled)).days + 1
    assert spark.table(star_schema.DOCTOR_DIMENSION).where("doctor_id = 1").count() == 2


def test_broken_reference_keeps_the_old_fact(spark, tmp_path, monkeypatch):
    data = _clinic(spark, tmp_path)
    held = star_schema.clinic_star_schema(spark, data).count()
    real = star_schema.doctor_versions
    monkeypatch.setattr(star_schema, "doctor_versions", lambda doctors: real(doctors.where("id > 1")))
    with pytest.raises(star_schema.BrokenReference):
        star_schema.clinic_star_schema(spark, data)
    assert spark.table(star_schema.APPOINTMENT_FACT).count() == held


def test_check_reference_counts_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    missing = check_reference(df, "k", spark.createDataFrame([(1,)], "id int"), "id")
    assert [tuple(r) for r in missing.collect()] == [(2, 2)]
    assert check_reference(df.where(F.col("k") == 1), "k", df, "k").isEmpty()
