"""The stages of the corpus pipeline on small made-up documents."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")

PT = "o rio desce da serra e a gente vai para o mar quando o sol nasce sobre as casas da vila".split()
EN = "the river comes down from the hills and people walk to the sea when the sun rises over the town".split()
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, lang_score double, key int, row int,"
    " row_key int, hit int, chosen int, position int, file string"
)


def _text(words, seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def rows():
    texts = [(_text(PT, i), "pt") for i in range(12)] + [(_text(EN, 100 + i), "en") for i in range(12)]
    texts += [texts[0], (texts[1][0] + " fim", None), (None, "pt"), ("", None), ("123 456", "en"), (_text(PT, 50), None), (_text(EN, 7, 8000), "en")]
    out = [(i, t, lang, f"s{i % 3}" if i % 4 else None) for i, (t, lang) in enumerate(texts)]
    return [*out, out[5], (None, texts[6][0], "pt", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Other columns have the names that the stages might use themselves."""
    return spark.createDataFrame([(*r, 1, "mine", 0.5, *range(6), "f") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(rows[3][1].split()[5:25])
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _others_kept(docs, out):
    assert out.columns == docs.columns
    assert all(tuple(r)[5:] == ("mine", 0.5, *range(6), "f") for r in out.collect())


def test_language(spark, docs, rows, data_dir):
    out = pipeline.keep_identified(spark, docs, data_dir)
    _others_kept(docs, out)
    kept = {r.doc_id: r.lang for r in out.collect()}
    assert set(kept) == {r[0] for r in rows if r[1] and any(c.isalpha() for c in r[1])}
    assert (kept[25], kept[29]) == ("pt", "pt")


def test_language_takes_long_texts_a_few_at_a_time(spark, data_dir, monkeypatch):
    @F.pandas_udf("string")
    def batch_size(text: pd.Series) -> pd.Series:
        return pd.Series([str(text.str.len().sum())] * len(text))

    monkeypatch.setattr(pipeline.language, "fit", lambda docs: None)
    monkeypatch.setattr(pipeline.language, "identify", lambda docs, model: docs.withColumn("lang_pred", batch_size("text")))
    long = spark.range(300, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("rio "), 25_000).alias("text"), F.lit(None).cast("string").alias("lang")
    )
    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    sizes = [int(r.lang) for r in pipeline.keep_identified(spark, long, data_dir).select("lang").collect()]
    assert len(sizes) == 300 and max(sizes) < 10_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit


def test_near_duplicates(spark, docs, rows, data_dir):
    out = pipeline.keep_one_of_each_group(spark, docs, data_dir)
    _others_kept(docs, out)
    assert sorted(r.doc_id for r in out.collect()) == [i for i in range(31) if i not in (24, 25)]


def test_decontamination(spark, docs, rows, data_dir):
    out = pipeline.drop_contaminated(spark, docs, data_dir)
    _others_kept(docs, out)
    assert sorted(str(r.doc_id) for r in out.collect()) == sorted(str(r[0]) for r in rows if r[0] != 3)


def test_mixing(spark, docs, rows, data_dir):
    out = pipeline.mix_sources(spark, docs, data_dir)
    _others_kept(docs, out)
    taken = [r.doc_id for r in out.collect()]
    assert {r[0] for r in rows} == set(taken) and len(taken) > len(set(taken))


def test_tokens(spark, docs, rows, data_dir):
    out = pipeline.store_tokens(spark, docs, data_dir).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(r[0]) for r in rows)


def test_empty_table_goes_through(spark, docs, data_dir):
    none = docs.limit(0)
    for _, stage in pipeline.STAGES:
        none = stage(spark, none, data_dir)
        assert none.isEmpty()


def test_all_stages(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    out = {r.doc_id for r in pipeline.run(spark, data_dir).collect()}
    assert not out & {3, 24, 25, 26, 27, 28} and {0, 1, 2, 29, 30} <= out
