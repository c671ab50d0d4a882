"""Hard negatives for contrastive training, found with a tree of split points.

For an anchor and one of its positives, a hard negative is a row of another
label that scores almost as high as the positive, but no higher. Scores are
inner products; with one more component that brings every row to the same
length, a window of scores is a ring of distances around the anchor.

The tree deals rows to the nearest of a few split points, again and again. For
each split point it knows how near and how far the rows under every sibling
lie. Where that range cannot meet a ring, the sibling is left out; all rows of
the leaves that remain are compared exactly.

The split points come from a bounded sample; their ranges cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camadas.llm.shared import materialized

#: Rows from which the split points are chosen, about.
SAMPLE = 10_000
#: Split points of a node.
WAYS = 8
#: Rows of a leaf, about, and the most numbers that one task holds of a leaf.
LEAF, NUMBERS = 2048, 1 << 20
#: Anchors compared with a part of a leaf at a time.
ASKED = 256
#: No bound: beyond every score.
FAR = 1 << 62

#: Per node: its split points, their own lengths squared, and where each one's rows go (a node, or ~leaf).
Tree = list[tuple[np.ndarray, np.ndarray]]


def _matrix(vectors: pd.Series, width: int, dtype: type = np.float64) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    if (vectors.map(len) == width).all():
        return np.stack(vectors.to_numpy()).astype(dtype) if len(vectors) else np.zeros((0, width), dtype)
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype).reshape(-1, width)


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with one more component, so that all are as long as the longest."""
    missing = np.maximum(0, longest - (rows * rows).sum(1))
    return np.column_stack([rows, np.sqrt(missing)])


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (points * points).sum(1) - 2 * (rows @ points.T)
    return np.sqrt(np.maximum(0, squares))


def _grown(sample: np.ndarray, rows: int) -> tuple[Tree, int]:
    """Split ``sample``, which stands for so many ``rows``, into leaves: the tree and their number."""
    tree: Tree = []
    leaves = 0
    random = np.random.default_rng(0)
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        own, above = waiting.pop()
        place = None
        if len(own) >= 4 * WAYS and len(own) * rows > LEAF * len(sample):
            tried = sample[random.choice(own, 3 * WAYS, replace=False)]
            between, chosen = _distances(tried, tried), [0]
            while len(chosen) < WAYS:
                chosen.append(int(between[:, chosen].min(1).argmax()))
            points = np.unique(tried[chosen], axis=0)
            nearest = _distances(sample[own], points).argmin(1)
            if nearest.min() < nearest.max():
                place = len(tree)
                tree.append((points, np.zeros(len(points), np.int64)))
                waiting += [(own[nearest == i], (place, i)) for i in range(len(points))]
        if place is None:
            place, leaves = ~leaves, leaves + 1
        if above:
            tree[above[0]][1][above[1]] = place
    return tree, leaves


def _dealt(tree: Tree, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Take ``rows`` down the tree: at each node, these rows, their distances
    to its split points and the nearest one."""
    waiting = [(0, np.arange(len(rows)))] if tree else []
    while waiting:
        node, own = waiting.pop()
        points, below = tree[node]
        distances = _distances(rows[own], points)
        nearest = distances.argmin(1)
        yield node, own, distances, nearest
        waiting += [(int(b), own[nearest == i]) for i, b in enumerate(below) if b >= 0 and (nearest == i).any()]


def _leaves(tree: Tree, rows: np.ndarray) -> np.ndarray:
    leaf = np.zeros(len(rows), np.int64)
    for node, own, _, nearest in _dealt(tree, rows):
        leaf[own] = ~tree[node][1][nearest]
    return leaf


def _ranges(points: DataFrame, tree: Tree, lift: partial) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per node, from each split point the least and greatest distance to the
    rows under each one, over all rows. Both are as large as the tree."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, _, distances, nearest in _dealt(tree, lift(batch["vector"])):
                for below in np.unique(nearest):
                    own = distances[nearest == below]
                    yield pd.DataFrame({
                        "node": node, "below": below, "point": np.arange(own.shape[1]), "least": own.min(0), "most": own.max(0)
                    })

    schema = "node int, below int, point int, least double, most double"
    measured = points.select("vector").mapInPandas(measure, schema).groupBy("node", "below", "point").agg(F.min("least"), F.max("most"))
    ranges = [(np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)) for p, _ in tree]
    for node, below, point, least, most in measured.collect():
        ranges[node][0][point, below], ranges[node][1][point, below] = least, most
    return ranges


def _met(tree: Tree, ranges: list, query: np.ndarray, near: np.ndarray, far: np.ndarray) -> list[int]:
    """The leaves that may hold a row in one of the rings (``near``, ``far``) around ``query``."""
    if not tree:
        return [0]
    found, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        points, below = tree[node]
        own = _distances(query[None], points)[0][:, None]
        least, most = ranges[node]
        lower = np.maximum(least - own, own - most).max(0)
        upper = (own + most).min(0)
        slack = 1e-6 * (1 + own.max())
        meets = ((lower <= far[:, None] + slack) & (upper >= near[:, None] - slack)).any(0)
        for place in below[meets].tolist():
            waiting.append(place) if place >= 0 else found.append(~place)
    return found


def _best(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor and window: higher scores, then smaller ids."""
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "other_id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class _Index:
    """All rows, dealt to leaves and these to parts that fit one task."""

    def __init__(self, points: DataFrame) -> None:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        rows, width, longest = points.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
        width, longest = width or 0, longest or 0.0
        self.width, self.longest = width, longest
        wanted = min(SAMPLE, (SAMPLE << 8) // max(1, width))
        lift = partial(_lift, width=width, longest=longest)
        sample = points.select("vector").sample(min(1.0, wanted / max(1, rows)), seed=1).toPandas()
        self.tree, leaves = _grown(lift(sample["vector"]), rows)
        self.ranges = _ranges(points, self.tree, lift)
        tree = self.tree

        @F.pandas_udf("int")
        def leaf(vector: pd.Series) -> pd.Series:
            return pd.Series(_leaves(tree, lift(vector)))

        self.leaf = leaf
        dealt = materialized(points.withColumn("leaf", leaf("vector")))
        held = dict(dealt.groupBy("leaf").count().collect())
        most = max(1, min(2 * LEAF, NUMBERS // max(1, width)))
        self.parts = F.array(*[F.lit(-(-held.get(i, 0) // most)) for i in range(leaves)])
        part = F.pmod(F.xxhash64("row"), F.greatest(F.get(self.parts, F.col("leaf")), F.lit(1)))
        self.points = dealt.withColumn("part", part.cast("int"))

    def _compare(self, visits: DataFrame, k: int, same: bool) -> DataFrame:
        """visits(leaf, row, label, vector, lows, highs) -> the best ``k`` rows in each window, by part of a leaf."""
        none = F.lit(None).cast("array<bigint>")
        rows = self.points.select("leaf", "part", F.lit(False).alias("asks"), "row", "id", "label", "vector", none.alias("lows"), none.alias("highs"))
        parts = F.sequence(F.lit(0), F.get(self.parts, F.col("leaf")) - 1)
        asked = visits.where(F.get(self.parts, F.col("leaf")) > 0).select(
            "leaf", F.explode(parts).alias("part"), F.lit(True).alias("asks"), "row", F.lit(0).cast("bigint").alias("id"),
            "label", "vector", "lows", "highs",
        )
        dealt = rows.unionByName(asked).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
        # Sums of products are exact in doubles up to 2^53, and quicker than those of integers.
        dtype = np.float64 if self.longest < 2**53 else np.int64
        search = partial(_search, width=self.width, dtype=dtype, k=k, same=same)
        return dealt.mapInPandas(search, "row bigint, window int, other bigint, other_id bigint, score bigint")

    def search(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """queries(row, label, vector, lows, highs) -> for each window of scores
        the first ``k`` rows of the same or of other labels."""
        tree, ranges, width, longest = self.tree, self.ranges, self.width, self.longest

        @F.pandas_udf("array<int>")
        def met(vector: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
            out = []
            for query, low, high in zip(_matrix(vector, width), lows, highs, strict=True):
                reach = query @ query + longest
                near, far = (np.sqrt(np.maximum(0, reach - 2.0 * np.asarray(s, np.float64))) for s in (high, low))
                out.append(_met(tree, ranges, np.append(query, 0), near, far))
            return pd.Series(out)

        # The leaf nearest to an anchor often holds enough rows to narrow its windows.
        first = _best(self._compare(queries.withColumn("leaf", self.leaf("vector")), k, same), k)
        floors = first.where(F.col("rank") == k).groupBy(F.col("row").alias("_row")).agg(
            F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors")
        )
        narrowed = queries.join(floors, F.col("row") == F.col("_row"), "left").withColumn(
            "lows", F.transform("lows", lambda low, i: F.coalesce(F.try_element_at("floors", i), low))
        )
        return _best(self._compare(narrowed.withColumn("leaf", F.explode(met("vector", "lows", "highs"))), k, same), k)


def _lift(vectors: pd.Series, width: int, longest: float) -> np.ndarray:
    return _lifted(_matrix(vectors, width), longest)


def _search(batches: Iterator[pd.DataFrame], width: int, dtype: type, k: int, same: bool) -> Iterator[pd.DataFrame]:
    """Each part's rows come first and are kept; the anchors that ask stream past them."""
    key, waiting, part = None, [], None
    for batch in batches:
        place = batch[["leaf", "part", "asks"]]
        starts = (place != place.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            rows = batch.iloc[start:end]
            here = (rows["leaf"].iat[0], rows["part"].iat[0])
            if here != key:
                key, waiting, part = here, [], None
            if not rows["asks"].iat[0]:
                waiting.append(rows)
                continue
            if part is None and waiting:
                held = pd.concat(waiting).sort_values(["id", "row"])
                labels, names = pd.factorize(held["label"])
                part = (held["row"].to_numpy(), held["id"].to_numpy(), labels, pd.Index(names), _matrix(held["vector"], width, dtype))
            for at in range(0, len(rows) if part else 0, ASKED):
                yield from _within(part, rows.iloc[at : at + ASKED], width, dtype, k, same)


def _within(part: tuple, asked: pd.DataFrame, width: int, dtype: type, k: int, same: bool) -> Iterator[pd.DataFrame]:
    others, ids, labels, names, vectors = part
    rows = asked["row"].to_numpy()
    scores = _matrix(asked["vector"], width, dtype) @ vectors.T
    fits = (names.get_indexer(asked["label"])[:, None] == labels) == same
    fits &= rows[:, None] != others
    for window in range(asked["lows"].map(len).max()):
        low = np.array([w[window] if window < len(w) else FAR for w in asked["lows"]], dtype)
        high = np.array([w[window] if window < len(w) else -FAR for w in asked["highs"]], dtype)
        inside = fits & (scores >= low[:, None]) & (scores <= high[:, None])
        if len(others) > k:
            # Of rows that tie for the last place, those with smaller ids stay.
            held = np.where(inside, scores, dtype(-2 * FAR))
            last = np.partition(held, -k, 1)[:, -k, None]
            above = inside & (held > last)
            ties = inside & (held == last)
            inside = above | (ties & (ties.cumsum(1) <= k - above.sum(1, keepdims=True)))
        a, b = np.nonzero(inside)
        yield pd.DataFrame({"row": rows[a], "window": window, "other": others[b], "other_id": ids[b], "score": scores[a, b].astype(np.int64)})


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least_percent: int = 80
) -> DataFrame:
    """vectors(vec_id, label, embedding) -> the hard negatives of the rows that ``anchors`` selects.

    A score is the inner product of two vectors whose components x became
    floor(scale * x); it must stay below 2^56. An anchor's positives are the rows of
    its label with the highest scores; a positive's negatives are those rows of
    other labels with the highest scores from ``least_percent`` of the
    positive's up to its own. Ties go to the smaller vec_id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; an
    anchor without positives or a positive without negatives has no row.

    Rows without id, label or vector and those with a null or non-finite
    component take no part. Vectors of different length compare as if the
    shorter one ended in zeros. Repeated rows are rows of their own. Other
    columns are ignored.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = materialized(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unusable).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("id"),
            F.col("label").cast("string").alias("label"), parts.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
        )
    )
    index = _Index(points.drop("asks"))
    queries = points.where("asks").drop("asks")
    everything = {"lows": F.array(F.lit(-FAR)), "highs": F.array(F.lit(FAR))}
    near = materialized(index.search(queries.withColumns(everything), positives, same=True))

    windows = near.groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))

    def least(positive: Column) -> Column:
        """So many percent of the score, rounded up to a whole number."""
        share = positive["score"] * least_percent
        return F.call_function("div", share, F.lit(100)) + (F.pmod(share, F.lit(100)) > 0).cast("int") * (share > 0).cast("int")

    asked = queries.join(windows, F.col("row") == F.col("_row")).select(
        "row", "id", "label", "vector", F.transform("near", least).alias("lows"), F.transform("near", lambda x: x["score"]).alias("highs")
    )
    hard = index.search(asked, negatives, same=False)
    positive = near.select(
        F.col("row").alias("_row"), (F.col("rank") - 1).alias("_window"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    named = queries.select(F.col("row").alias("_anchor"), F.col("id").alias("anchor_id"))
    return (
        hard.join(positive, (F.col("row") == F.col("_row")) & (F.col("window") == F.col("_window")))
        .join(named, F.col("row") == F.col("_anchor"))
        .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
