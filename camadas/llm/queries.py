"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.llm import (
    article_text,
    decontamination,
    language,
    mixing,
    overlap_join,
    personal_data,
    repeated_lines,
    repeated_text,
    sharding,
    token_store,
    vector_neighbours,
)
from camadas.llm.shared import new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts stay together."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of 150 % of the corpus, by source
    weight, and where its first copy stands in the order of training."""
    mix = mixing.training_order(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2.0)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"),
        "source", F.get("positions", F.lit(0)).alias("first_position"), F.get("places", F.lit(0)).alias("first_place"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of learning."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    )
    model = language.fit(documents.where(~F.col("held_out")))
    return language.identify(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), length=10
    )
    return found.select(
        "doc_id", F.col("n_words").cast("bigint"), F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), "near_items",
    )


def document_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.9 on three-word shingles."""
    groups = overlap_join.overlap_groups(_table(spark, data_dir, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [personal_data.number_of(kind, "base").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.concat("base", "added")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document as token ids, read the store back and report each one.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder, path = tokenizer_dir or os.environ["TOKENIZER_DIR"], new_folder(spark)
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(spark, path, with_ids=False)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, grouped by such links."""
    return vector_neighbours.near_duplicates(_table(spark, data_dir, "embeddings"), least=0.98)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier ones."""
    cut = repeated_text.cut_repeats(_table(spark, data_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), "kept_sha256")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without runs of three lines, long passages or short texts seen earlier."""
    cut = repeated_lines.drop_repeated_runs(_table(spark, data_dir, "documents"), run=3)
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without all that surrounds it."""
    return article_text.extract_articles(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
