"""Silver and gold models are narrow: no shuffle and no Python in their plans."""

import pytest

from camadas.plans import models, patients, warehouse
from camadas.plans import schemas as S


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [models.silver_appointments, models.silver_patients, models.silver_doctors, models.silver_job_postings])
def test_silver_views_are_narrow(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "source,frame",
    [
        (S.APPOINTMENTS, models.gold_appointments_frame),
        (S.PATIENTS, models.gold_patients_frame),
        (S.DOCTORS, models.gold_doctors_frame),
        (S.POSTINGS, lambda df: models.gold_job_postings_frame(df, strict=False)),
    ],
)
def test_gold_projections_are_narrow_and_pruned(spark, sf0001, source, frame):
    silver = spark.read.parquet(f"{sf0001}/{source}.parquet").select(*S.SILVER_COLUMNS[source])
    plan = _plan(frame(silver))
    assert "Exchange" not in plan and "Python" not in plan
    scanned = plan.split("FileScan parquet")[1].split("]")[0]
    for extra in ("_loaded_at", "_batch_id", "_scrape_run"):
        assert extra not in scanned


def test_latest_state_reads_only_the_columns_it_needs(spark, sf0001):
    scanned = _plan(patients.patients_by_state(spark, sf0001)).split("FileScan parquet")[1].split("]")[0]
    assert {c.split("#")[0].strip(" [") for c in scanned.split(",")} == {"id", "uf", "_loaded_at"}


def test_a_model_is_not_built_on_a_failed_one(spark, sf0001, tmp_path):
    """The folder lacks the doctors, so both of their models fail and the others do not."""
    for name in (S.APPOINTMENTS, S.PATIENTS, S.POSTINGS):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    outcome = {alias: error for _, alias, _, error in warehouse.build_warehouse(spark, str(tmp_path))}
    assert {alias for alias, error in outcome.items() if error} == {"silver_cadastro_medico", "cadastro_medicos"}
    assert outcome["cadastro_medicos"] == "not built: silver_cadastro_medico failed"
