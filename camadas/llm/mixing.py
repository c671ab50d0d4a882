"""Mix sources to target weights along a time-varying curriculum.

Every source gets a target number of words. Its weight moves linearly over
the run, so the words it has handed out by time t are the integral of that
schedule, and its target is the integral over the whole run. Each document copy sits at a known offset in its source's stream of
words; inverting the integral at this offset gives the moment of training at
which the copy is due. Sorting by that moment yields the mixed corpus.

Sizes and targets are sums, offsets come from range-wise running totals, and
the sort is a range sort: no source, however large, meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import free_name, materialized, row_hash, with_running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, min_epochs: float, max_epochs: float
) -> DataFrame:
    """sizes(source, source_size) -> source, source_size, rank, target.

    Sources in code point order (null last) take ``weights`` in turn. A target
    is ``level * weight``, held between ``min_epochs`` and ``max_epochs`` times
    the source's size, with the one level at which all targets add up to
    ``share`` of all words. That sum is piecewise linear in the level, so the
    level follows from the running sums over its bends. Works on one row per
    source.
    """
    ranked = sizes.select(
        "source", F.col("source_size").cast("bigint").alias("source_size"),
        (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("rank"),
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight)
    bends = ranked.select(
        F.explode(F.array(
            F.struct((F.col("source_size") * min_epochs / F.col("weight")).alias("at"), F.col("weight").alias("slope")),
            F.struct((F.col("source_size") * max_epochs / F.col("weight")).alias("at"), (-F.col("weight")).alias("slope")),
        )).alias("b")
    ).groupBy(F.col("b.at").alias("at")).agg(F.sum("b.slope").alias("slope"))
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = ranked.agg(F.sum("source_size").alias("words"))
    sums = (
        bends.select("at", F.sum("slope").over(upto).alias("w"), F.sum(F.col("slope") * F.col("at")).over(upto).alias("s"))
        .crossJoin(F.broadcast(total))
        .withColumn("given", F.col("words") * min_epochs + F.col("at") * F.col("w") - F.col("s"))
        .where(F.col("given") <= F.col("words") * share + 1e-6)
    )
    last = sums.agg(F.max_by(F.struct("at", "w", "s", "words"), "at").alias("l")).select(
        F.when(
            F.col("l.w") > 1e-9,
            (F.col("l.words") * (share - min_epochs) + F.col("l.s")) / F.col("l.w"),
        ).otherwise(F.col("l.at")).alias("level")
    )
    return ranked.crossJoin(F.broadcast(last)).select(
        "source", "source_size", "rank",
        F.greatest(
            F.col("source_size") * min_epochs,
            F.least(F.col("source_size") * max_epochs, F.coalesce("level", F.lit(0.0)) * F.col("weight")),
        ).alias("target"),
    )


def due_time(given: Column, start: Column, end: Column) -> Column:
    """The time in [0, 1] by which a source has handed out the share ``given``
    of its target, when its weight moves linearly from ``start`` to ``end``."""
    bend = end - start
    root = F.sqrt(start * start + (end * end - start * start) * given)
    return F.when(F.abs(bend) < 1e-12, given).otherwise((root - start) / bend)


def training_positions(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    ramps: tuple[tuple[float, float], ...] = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5)),
    share: float = 1.5,
    min_epochs: float = 0.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """documents(doc_id, text, source) -> one row per document: doc_id, source,
    size (words), source_size, target, positions (ascending times in [0, 1),
    one for each copy the mix takes), row_key (hash of the whole row).

    Sources take ``weights`` and ``ramps`` (factors of the weight at the start
    and the end of training) in turn. A source's target follows its mean weight
    over the run. A source's words are taken in a fixed pseudo-random
    order, whole documents at a time, over again until its target is met to
    within half a document. A null text has no words; a source without words
    gets no target and no copies; null is a source like any other. Rows that
    repeat a document count each by themselves. Other columns are ignored.
    """
    if not 0 <= min_epochs <= share <= max_epochs:
        raise ValueError("share must lie between min_epochs and max_epochs")
    docs = materialized(documents.select(
        "doc_id", "source", row_hash(documents).alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ))
    turns = range(math.lcm(len(weights), len(ramps)))
    mean_weights = tuple(weights[i % len(weights)] * sum(ramps[i % len(ramps)]) / 2 for i in turns)
    targets = source_targets(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), mean_weights, share, min_epochs, max_epochs
    )
    placed = with_running_total(docs, ["source"], "row_key", "size", "_before")
    t = targets.select(F.col("source").alias("_source"), "source_size", "target", "rank")
    placed = placed.join(t, F.col("source").eqNullSafe(F.col("_source")))
    turn = (F.col("rank") % len(ramps) + 1).cast("int")
    start = F.element_at(F.array(*[F.lit(float(a)) for a, _ in ramps]), turn)
    end = F.element_at(F.array(*[F.lit(float(b)) for _, b in ramps]), turn)
    epochs = int(-(-max_epochs // 1))

    def copy(epoch: int) -> Column:
        middle = F.col("_before") + F.col("source_size") * epoch + F.col("size") / 2
        return F.when(middle < F.col("target"), due_time(middle / F.col("target"), start, end))

    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.array_compact(F.array(*[copy(e) for e in range(epochs)])).alias("positions"), "row_key",
    )


def training_order(documents: DataFrame, **schedule) -> DataFrame:
    """What ``training_positions`` returns, with the column places: where each
    copy of the document stands in the mixed corpus, counted from 0.

    Takes the same options. The copies of all sources are sorted together by
    training position, range by range; ``mixed_corpus`` has the same order.
    """
    rows = materialized(training_positions(documents, **schedule).withColumn("_row", F.monotonically_increasing_id()))
    copies = rows.select(
        "_row", "row_key", F.explode("positions").alias("_position"), F.lit(1).alias("_one")
    ).withColumn("_at", F.floor(F.col("_position") * 2.0**62).cast("bigint"))
    sorted_copies = with_running_total(copies, [], "_at", "_one", "_place", ties=("_position", "row_key"))
    places = sorted_copies.groupBy(F.col("_row").alias("_of")).agg(F.sort_array(F.collect_list("_place")).alias("_places"))
    return rows.join(places, F.col("_row") == F.col("_of"), "left").select(
        *[c for c in rows.columns if c != "_row"], F.coalesce("_places", F.array().cast("array<bigint>")).alias("places")
    )


def mixed_corpus(documents: DataFrame, **schedule) -> DataFrame:
    """``documents`` with all their columns, one row for each copy that
    ``training_positions`` takes, range-sorted by training position.

    Takes the same options. Rows are matched by the hash of all their columns;
    rows that agree in every column are interchangeable and keep their number.
    """
    row, key, position = (free_name(documents, name) for name in ("row", "row_key", "position"))
    copies = training_positions(documents, **schedule).select(F.col("row_key").alias(key), F.explode("positions").alias(position))
    rows = documents.withColumn(row, row_hash(documents)).dropDuplicates([row])
    mixed = rows.join(copies, F.col(row) == F.col(key))
    return mixed.orderBy(position, row).select(*documents.columns)
