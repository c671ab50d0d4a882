"""Delete runs of lines that repeat an earlier run.

Winnowing picks fingerprints: of the hashes of ``run`` consecutive lines, the
smallest. Two equal runs have the same fingerprint at the same place, so a
fingerprint that stands in one place only rules its runs out. From each place of
a repeated fingerprint the match is extended both ways, over all runs that
chose it, and every run but the first of its kind is deleted.

Fewer lines are a run as well when they hold many words, since a long passage
does not recur by chance; a short text is compared as a whole.

A common line never pairs its places with each other: places only meet the
first one, found by an aggregation that combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camadas.llm.shared import materialized, order_hash

#: A run of characters that are not white space.
WORD = r"[^\x20\x09-\x0D]+"


def _runs(run: int, words: int) -> Column:
    """array<struct<start, end, whole, r>>: all runs of the lines in the columns
    ``h`` (hashes) and ``w`` (words); end inclusive, r the run's hashes."""

    def of_length(n: int) -> Column:
        def window(i: Column) -> Column:
            many = F.lit(True) if n == run else F.aggregate(F.slice("w", i + 1, n), F.lit(0), lambda a, b: a + b) >= words
            return F.struct(i.alias("start"), (i + n - 1).alias("end"), (~many).alias("whole"), F.slice("h", i + 1, n).alias("r"))

        found = F.transform(F.sequence(F.lit(0), F.greatest(F.size("h") - n, F.lit(0))), window)
        return F.filter(found, lambda x: (F.size("h") >= n) & (~x["whole"] | (F.size("h") == n)))

    return F.concat(*[of_length(n) for n in range(1, run + 1)])


def drop_repeated_runs(documents: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """documents(doc_id, text) -> doc_id, n_lines, n_removed, kept, row_key.

    A line goes when it lies in ``run`` consecutive lines, or in fewer that
    hold at least ``words`` words together, that also stand earlier: in a
    document with a smaller doc_id (those without id come last, ties go by
    hash), or further up in the same text. A text of fewer than ``run`` lines
    also goes when an earlier text is the same. kept: the other lines, joined
    again; null when the text is null. Lines end at a line feed and are
    compared exactly. Rows equal in doc_id and text get one verdict. Other
    columns are ignored.
    """
    docs = documents.select("doc_id", "text", order_hash("doc_id", "text").alias("row_key"))
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", "row_key", F.transform(F.split("text", "\n", -1), lambda x: F.struct(F.xxhash64(x).alias("h"), F.regexp_count(x, F.lit(WORD)).alias("w"))).alias("l")
    ).select("doc_id", "row_key", F.col("l.h").alias("h"), F.col("l.w").alias("w"))
    chosen = materialized(
        lines.select("doc_id", "row_key", F.explode(_runs(run, words)).alias("x")).select("doc_id", "row_key", "x.*").select(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "start", "end").alias("place"),
            F.array_min("r").alias("mark"), F.xxhash64("r", "whole").alias("run"),
            (F.col("start") + F.array_position("r", F.array_min("r"))).alias("at"),
        )
    )
    spot = F.struct("place.row_key", "at")
    marks = chosen.groupBy("mark").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where("a != b").select(F.col("mark").alias("_mark"))
    extended = chosen.join(marks, F.col("mark") == F.col("_mark")).select("run", "place")
    first = extended.groupBy(F.col("run").alias("_run")).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    repeated = (
        extended.join(first, F.col("run") == F.col("_run")).where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.row_key").alias("_key")).agg(F.collect_set(F.struct("place.start", "place.end")).alias("runs"))
    )
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"]))))
    judged = docs.join(repeated.select("_key", gone.alias("gone")), F.col("row_key") == F.col("_key"), "left")
    own = F.split("text", "\n", -1)
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(own, lambda x, i: ~F.array_contains("gone", i)), "\n")
    )
    return judged.select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(own)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"), kept.alias("kept"), "row_key",
    )
