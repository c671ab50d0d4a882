"""Streaming jobs: any split into micro-batches and a stop/restart give the
same final tables as the batch answer."""

import pytest
import os
import shutil

from pyspark.sql import functions as F

from camadas.plans import schemas as S
from camadas.plans.appointments import current_appointments
from camadas.storage import read_table
from camadas.streaming import ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _split_copy(spark, src_dir, name, work, parts):
    """Land ``name`` as a folder of part files, in random row order."""
    staged = os.path.join(work, "staged")
    spark.read.parquet(f"{src_dir}/{name}.parquet").orderBy(F.rand(7)).repartition(parts).write.parquet(staged)
    return sorted(f for f in os.listdir(staged) if f.endswith(".parquet")), staged


def _land(staged, files, data_dir, name):
    target = os.path.join(data_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staged, f), os.path.join(target, f))


def test_appointments_stream_restart(spark, odd, tmp_path):
    files, staged = _split_copy(spark, odd, S.APPOINTMENTS, str(tmp_path), 6)
    data_dir = str(tmp_path / "landing")
    _land(staged, files[:3], data_dir, S.APPOINTMENTS)
    ingest.appointments_stream_ingest(spark, data_dir, max_files_per_trigger=1)
    _land(staged, files[3:], data_dir, S.APPOINTMENTS)
    final = ingest.appointments_stream_ingest(spark, data_dir, max_files_per_trigger=2)
    expected = current_appointments(spark.read.parquet(f"{odd}/{S.APPOINTMENTS}.parquet"))
    assert _rows(final) == _rows(expected)
    again = ingest.appointments_stream_ingest(spark, data_dir)
    assert _rows(again) == _rows(expected)


def test_postings_stream_drops_copies_across_batches(spark, odd, tmp_path):
    files, staged = _split_copy(spark, odd, S.POSTINGS, str(tmp_path), 5)
    data_dir = str(tmp_path / "landing")
    _land(staged, files[:2], data_dir, S.POSTINGS)
    ingest.job_postings_stream_ingest(spark, data_dir, max_files_per_trigger=1)
    _land(staged, files[2:], data_dir, S.POSTINGS)
    ingest.job_postings_stream_ingest(spark, data_dir, max_files_per_trigger=1)
    table = read_table(spark, f"stream.empregos_jaragua_do_sul_{ingest.state_suffix(data_dir)}")
    expected = spark.read.parquet(f"{odd}/{S.POSTINGS}.parquet").select(*ingest.POSTING_COLUMNS).distinct()
    assert _rows(table) == _rows(expected)


def test_hourly_windows_independent_of_batching(spark, odd, tmp_path):
    files, staged = _split_copy(spark, odd, S.APPOINTMENTS, str(tmp_path), 4)
    data_dir = str(tmp_path / "landing")
    _land(staged, files, data_dir, S.APPOINTMENTS)
    split = _rows(ingest.appointments_hourly_windows(spark, data_dir, max_files_per_trigger=1))
    whole = _rows(ingest.appointments_hourly_windows(spark, odd))
    assert split == whole


def test_api_stream_quarantine(spark, odd):
    records = ingest.api_responses_stream_decode(spark, odd)
    quarantine = read_table(spark, f"stream.api_quarentena_{ingest.state_suffix(odd)}")
    raw = spark.read.parquet(f"{odd}/api_responses.parquet")
    n_bad = raw.where("status_code IS NULL OR status_code <> 200").count()
    assert quarantine.count() >= n_bad
    assert records.select("response_id", "record_no").distinct().count() == records.count()


def test_stream_rebuilds_when_catalog_forgets_its_table(spark, odd, tmp_path):
    files, staged = _split_copy(spark, odd, S.APPOINTMENTS, str(tmp_path), 3)
    data_dir = str(tmp_path / "landing")
    _land(staged, files, data_dir, S.APPOINTMENTS)
    first = _rows(ingest.appointments_stream_ingest(spark, data_dir))
    spark.sql(f"DROP TABLE stream.agenda_medica_{ingest.state_suffix(data_dir)}__log")
    again = _rows(ingest.appointments_stream_ingest(spark, data_dir))
    assert again == first


def test_stream_resumes_after_a_stop(spark, odd, tmp_path, monkeypatch):
    """A stream that stops inside its first run continues where it was."""
    source = spark.read.parquet(f"{odd}/bronze_agenda_medica.parquet")
    source.repartition(4).write.parquet(f"{tmp_path}/bronze_agenda_medica.parquet")
    expected = sorted(map(tuple, ingest.appointments_hourly_windows(spark, odd).collect()))
    real, calls = ingest.replace_batch_rows, []

    def stops(rows, table, batch_id):
        real(rows, table, batch_id)
        calls.append(batch_id)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(ingest, "replace_batch_rows", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest.appointments_hourly_windows(spark, str(tmp_path), max_files_per_trigger=1)
    monkeypatch.undo()
    again = ingest.appointments_hourly_windows(spark, str(tmp_path), max_files_per_trigger=2)
    assert sorted(map(tuple, again.collect())) == expected
