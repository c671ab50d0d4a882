"""Find benchmark passages in a corpus with a positional inverted index.

The index holds one posting (document, position) for every corpus word that a
benchmark item uses. An item's passage of ten words can only occur where its
rarest word does, so each passage is looked up by that word alone: a posting
at position p of a word that stands at q in the item proposes the alignment
p - q. All passages of an item that lie on one alignment are then compared
with the document at once, word by word.

Words come from the text natively, the benchmark's words and key terms are
broadcast after counting them, and alignments are gathered per document, so
neither a frequent word nor a passage that half the corpus holds meets in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import broadcast_if_small, lower_ascii, materialized, order_hash

#: Digits, lower-case ASCII letters and everything beyond ASCII. Stated as what
#: it holds: Java matches a negated class of several ranges far more slowly.
WORD = r"[0-9a-z\x80-\x{10FFFF}]+"


def words(text: str) -> Column:
    """The words of a text with A to Z lower-cased; none for null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """documents(_doc, text), terms(term) -> _doc, term, position for each
    occurrence of a term."""
    found = documents.select("_doc", F.posexplode(words("text")).alias("position", "term"))
    return found.join(broadcast_if_small(terms), "term").select("_doc", "term", "position")


def key_terms(items: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """items(_item, words) -> _item, term, at: the positions whose word is the
    rarest of at least one window of ``length`` words, by postings in ``index``."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = items.select("_item", F.size("words").alias("n_item"), F.posexplode("words").alias("at", "term"))
    ranked = placed.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    window = Window.partitionBy("_item").orderBy("at").rowsBetween(0, length - 1)
    rarest = ranked.withColumn("key", F.min(F.struct("n", "at", "term")).over(window))
    starts = F.col("at") <= F.greatest(F.col("n_item") - length, F.lit(0))
    return rarest.where(starts & (F.col("key.n") > 0)).select("_item", "key.term", F.col("key.at").alias("at")).distinct()


def find_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 20, near_share: float = 0.8
) -> DataFrame:
    """documents(doc_id, text), benchmark(item_id, text) -> one row per
    document: doc_id, n_words, hits, items, near_items, row_key (hash of the row's
    doc_id and text).

    hits: word positions inside an occurrence of ``length`` consecutive item
    words (all words of a shorter item). items: ids, as strings in order, of
    the items with such an occurrence. near_items: items of which at least
    ``near_share`` of the key terms occur in item order within ``slack`` words
    of where the item would have them, as in a lightly edited passage.

    A null or wordless text has no words and no hits; an item without words
    matches nothing; an item without id counts under the empty string. Rows
    repeated in either table each keep their result. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text", order_hash("doc_id", "text").alias("_doc"))
    items = materialized(
        benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words("text").alias("words")
        ).where(F.size("words") > 0).distinct().withColumn("_item", order_hash("item_id", F.array_join("words", " ")))
    )
    terms = items.select(F.explode("words").alias("term")).distinct()
    index = materialized(postings(docs, terms))
    keys = materialized(key_terms(items, index, length))
    per_item = keys.groupBy("_item").agg(F.count(F.lit(1)).alias("n_keys"))
    aligned = (
        index.join(broadcast_if_small(keys), "term")
        .groupBy("_doc", "_item", (F.col("position") - F.col("at")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("n_found"))
    )
    proposed = (
        aligned.join(broadcast_if_small(items.join(per_item, "_item")), "_item")
        .groupBy("_doc").agg(F.collect_list(F.struct("item_id", "words", "n_keys", "shift", "n_found")).alias("proposed"))
        .withColumnRenamed("_doc", "_d")
    )
    compared = docs.join(proposed, F.col("_doc") == F.col("_d"), "left").select(
        "doc_id", F.col("_doc").alias("row_key"),
        # The words enter as the only element of an array: they are then split
        # once per document, not once per alignment.
        F.transform(F.array(words("text")), lambda own: F.struct(
            F.size(own).alias("n_words"),
            F.transform(F.coalesce("proposed", F.array()), lambda p: _occurrences(own, p, length)).alias("found"),
        ))[0].alias("m"), "proposed",
    )
    matched = F.filter("m.found", lambda f: F.size(f["starts"]) > 0)
    return compared.select(
        "doc_id", F.col("m.n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.transform(matched, lambda f: F.flatten(
            F.transform(f["starts"], lambda s: F.sequence(s, s + f["span"] - 1))
        )))).alias("hits"),
        F.array_sort(F.array_distinct(F.transform(matched, lambda f: f["item_id"]))).alias("items"),
        _near("proposed", slack, near_share).alias("near_items"), "row_key",
    )


def _occurrences(own: Column, proposal: Column, length: int) -> Column:
    """Where windows of the proposed item stand in the document's words."""
    n = F.size(proposal["words"])
    span = F.least(F.lit(length), n)
    same = F.array_join(F.transform(
        proposal["words"],
        lambda w, i: F.when(F.get(own, (i + proposal["shift"]).cast("int")) == w, "1").otherwise("0"),
    ), "")
    full = F.repeat(F.lit("1"), span)

    def starts(flags: Column) -> Column:
        return F.when(F.contains(flags, full), F.transform(
            F.filter(F.sequence(F.lit(0), n - span), lambda i: F.substr(flags, i + 1, span) == full),
            lambda i: (i + proposal["shift"]).cast("int"),
        )).otherwise(F.array().cast("array<int>"))

    # As the only element of an array, the comparison is made once, not for every start.
    return F.struct(
        proposal["item_id"].alias("item_id"), span.alias("span"), F.transform(F.array(same), starts)[0].alias("starts")
    )


def _near(proposed: str, slack: int, share: float) -> Column:
    """Items whose key terms, summed over alignments at most ``slack`` apart, suffice."""
    def nearby(p: Column) -> Column:
        close = F.filter(proposed, lambda o: (o["item_id"] == p["item_id"]) & (F.abs(o["shift"] - p["shift"]) <= slack))
        return F.aggregate(close, F.lit(0).cast("bigint"), lambda n, o: n + o["n_found"])

    return F.coalesce(F.array_sort(F.array_distinct(F.transform(
        F.filter(proposed, lambda p: nearby(p) >= p["n_keys"] * share), lambda p: p["item_id"],
    ))), F.array().cast("array<string>"))
