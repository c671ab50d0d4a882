"""Delta tables: small merges write little, batches can be redelivered and
withdrawn, a stop at any point shows nothing half done."""

import pytest
from pyspark.sql import functions as F

from camadas.operators.deltas import DeltaTable

SCHEMA = "id long, t long, v string, day string"


@pytest.fixture
def table(spark, request):
    def made(**options):
        t = DeltaTable(spark, f"t_deltas.{request.node.name.lower()}", ("id",), ("t",), f"t_deltas.{request.node.name.lower()}_keyless", **options)
        t.create(spark.createDataFrame([], SCHEMA).drop("day"))
        return t

    return made


def _merge(table, *rows):
    table.merge(table.spark.createDataFrame(rows, SCHEMA), F.col("day"))


def _rows(table):
    return sorted(tuple(r) for r in table.current().collect())


def _files(spark, table):
    spark.sql(f"REFRESH TABLE {table.rows}")
    return set(spark.table(table.rows).inputFiles())


def test_small_merge_adds_files_and_leaves_the_others(spark, table):
    t = table()
    t.merge(spark.range(20_000).select("id", F.lit(1).cast("long").alias("t"), F.lit("a").alias("v"), F.lit("d1").alias("day")), F.col("day"))
    before = _files(spark, t)
    _merge(t, (5, 2, "b", "d2"), (5, 1, "old", "d2"), (None, 1, "no key", "d2"))
    added = _files(spark, t) - before
    assert before <= _files(spark, t) and spark.read.parquet(*added).count() == 2
    assert t.current().count() == 20_000 and t.current().where("id = 5").first().v == "b"
    assert [r.v for r in spark.table(t.keyless).collect()] == ["no key"]


def test_redelivery_withdrawal_and_compaction(table):
    t = table()
    assert _rows(t) == []
    _merge(t, (1, 1, "a", "d1"), (2, 1, "a", "d1"))
    _merge(t, (1, 2, "b", "d2"), (3, 2, "b", "d2"))
    both = _rows(t)
    assert both == [(1, 2, "b"), (2, 1, "a"), (3, 2, "b")]
    for _ in range(2):
        t.withdraw("d2")
        assert _rows(t) == [(1, 1, "a"), (2, 1, "a")] and t.batches() == {"d1"}
    _merge(t, (1, 2, "b", "d2"), (3, 2, "b", "d2"))
    assert _rows(t) == both
    t.compact()
    assert _rows(t) == both and t.batches() == {"d1", "d2"}
    t.withdraw("d2")
    assert _rows(t) == [(1, 1, "a"), (2, 1, "a")]
    _merge(t, (1, 3, "c", "d2"))
    assert _rows(t) == [(1, 3, "c"), (2, 1, "a")]


def test_many_merges_compact_by_themselves(table):
    t = table(most_commits=3)
    for day in range(6):
        _merge(t, (day % 2, day, str(day), f"d{day}"), (None, day, None, f"d{day}"))
    assert _rows(t) == [(0, 4, "4"), (1, 5, "5")]
    assert t.spark.table(t.keyless).count() == 6
    assert t.spark.table(t.log).agg(F.max("_era")).first()[0] > 0


def test_rows_that_the_log_does_not_name_stay_hidden(spark, table, monkeypatch):
    t = table()
    _merge(t, (1, 1, "a", "d1"))

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(DeltaTable, "_log", stopped)
    with pytest.raises(RuntimeError):
        _merge(t, (1, 9, "half done", "d2"))
    with pytest.raises(RuntimeError):
        t.compact()
    monkeypatch.undo()
    assert _rows(t) == [(1, 1, "a")] and t.batches() == {"d1"}
    _merge(t, (1, 2, "b", "d2"))
    assert _rows(t) == [(1, 2, "b")]
