"""From raw documents to a token store, ready for training.

``STAGES`` lists the steps in order. Each takes the documents that its
predecessor kept and returns documents with the same columns; the last one
returns what the token store holds. ``run`` applies them to the documents of a
data folder and keeps each result as Parquet in the shared folder.

Every stage takes an empty table, and columns of any other name pass through
it unchanged. Rows that repeat a document are documents too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.llm import decontamination, language, mixing, overlap_join, token_store
from camadas.llm.shared import free_name, materialized, new_folder, order_hash, short_batches


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language; name the language where it is missing.

    A null, empty or letterless text has no language, and without a single
    labelled text no document has. Of languages that fit alike the first wins.
    """
    own = {c: free_name(docs, c) for c in ("lang_pred", "lang_score") if c in docs.columns}
    renamed = docs.withColumnsRenamed(own)
    found = language.identify(renamed, language.fit(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    named = found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*renamed.columns)
    with short_batches(spark):
        return materialized(named.withColumnsRenamed({new: old for old, new in own.items()}))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by a Jaccard similarity of 0.8 on five-word
    shingles, keep the one with the smallest doc_id.

    Null and wordless texts are like no other and stay. A document without id
    gives way to one with an id; of rows that share id and text one stays.
    """
    with short_batches(spark):
        groups = overlap_join.overlap_groups(docs, words=5, percent=80)
    first = groups.where(F.col("group_key").isNotNull()).groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    )
    key, chosen = free_name(docs, "key"), free_name(docs, "chosen")
    first = first.select(F.col("first.row_key").alias(chosen))
    keyed = docs.withColumn(key, order_hash("doc_id", "text"))
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = keyed.where(has_word).join(first, F.col(key) == F.col(chosen), "left_semi").dropDuplicates([key])
    return kept.unionByName(keyed.where(~has_word)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Null and wordless texts hold none. Rows that share id and text go together.
    """
    found = decontamination.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    key, hit = free_name(docs, "key"), free_name(docs, "hit")
    bad = found.where(F.size("hits") > 0).select(F.col("row_key").alias(hit))
    return docs.withColumn(key, order_hash("doc_id", "text")).join(bad, F.col(key) == F.col(hit), "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources approach their weights, in training
    order. Every document is taken at least once and at most twice.

    A null source is a source like any other. Wordless documents go along with
    their source; one without any words gives none.
    """
    return mixing.mixed_corpus(docs, weights=(5, 2, 1), share=1.5, min_epochs=1.0, max_epochs=2.0)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token ids in the order in which they are stored,
    and return the store's table of documents.

    A null text is stored as an empty one. Documents that are not read from
    files are stored by id and text.
    """
    path, order = new_folder(spark), ("doc_id", "text")
    if docs.inputFiles():
        docs = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        order = ("file", "row")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with short_batches(spark):
        token_store.write_tokens(docs, path, tokenizer, end_id=2, order=order)
    return token_store.read_tokens(spark, path, with_ids=False)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir))
    return docs
