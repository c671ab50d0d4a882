"""Merges: batch order does not matter, reruns and resumes change nothing."""

from pyspark.sql import functions as F

from camadas.operators.merge import merge_batches, scd2_merge
from camadas.plans.appointments import CURRENT_COLUMNS, current_appointments


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_batch_merge_chunking_resume_and_rerun(spark, odd):
    src = spark.read.parquet(f"{odd}/bronze_agenda_medica.parquet")
    expected = _rows(current_appointments(src))
    one = merge_batches(src, "t_merge.all", "_batch_id", ["id"], "_loaded_at", CURRENT_COLUMNS, "t_merge.all_q")
    assert _rows(one) == expected
    few = src.where(F.col("_batch_id") < 20230301)
    merge_batches(few, "t_merge.step", "_batch_id", ["id"], "_loaded_at", CURRENT_COLUMNS, "t_merge.step_q",
                  batches_per_commit=7, stop_after=2)
    resumed = merge_batches(src, "t_merge.step", "_batch_id", ["id"], "_loaded_at", CURRENT_COLUMNS, "t_merge.step_q",
                            batches_per_commit=200)
    assert _rows(resumed) == expected
    again = merge_batches(src, "t_merge.step", "_batch_id", ["id"], "_loaded_at", CURRENT_COLUMNS, "t_merge.step_q")
    assert _rows(again) == expected
    assert spark.table("t_merge.step_q").count() == src.where("id IS NULL").count()


def test_scd2_rerun_adds_no_versions(spark, odd):
    src = spark.read.parquet(f"{odd}/bronze_cadastro_cliente.parquet")
    tracked = ["uf", "cpf", "rua", "nome", "email", "bairro", "cidade", "numero", "telefone", "created_at", "data_nascimento"]
    first = _rows(scd2_merge(src, "t_merge.hist", "id", "_loaded_at", tracked))
    second = _rows(scd2_merge(src, "t_merge.hist", "id", "_loaded_at", tracked))
    assert first == second
    current = spark.table("t_merge.hist").where("is_current")
    assert current.count() == current.select("id").distinct().count() == src.select("id").distinct().count()
