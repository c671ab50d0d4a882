"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from camadas.llm import hard_negatives
from camadas.llm.hard_negatives import mine_hard_negatives


def _expected(rows, every, k=5):
    usable = [
        (i, lab, [math.floor(256 * float(x)) for x in v]) for i, v, lab in rows
        if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (anchor, label, query) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i, lab == label) for n, (i, lab, v) in enumerate(usable) if n != at
        )
        for p, positive, _ in [s for s in scored if s[2]][:k]:
            hard = [(i, -n) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:k]
            out += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(hard, 1)]
    return sorted(out)


def _found(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, row string, leaf int")
    return sorted(map(tuple, mine_hard_negatives(table.repartition(3), F.col("vec_id") % every == 0).collect()))


def _clustered(n, seed=0, width=6):
    """Clusters of any label, with copies in between."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((12, width))
    near = centres[random.integers(0, 12, n)] + random.standard_normal((n, width)) * random.choice([0, 0.05, 0.3], (n, 1))
    return [(i, v.astype(np.float32).tolist(), int(random.integers(0, 4))) for i, v in enumerate(near)]


@pytest.mark.parametrize("leaf", [20, 2048])
def test_equals_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    rows = _clustered(900)
    assert _found(spark, rows, 20) == _expected(rows, 20) != []


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 5)
    odd = [
        (None, [1.0, 1.0], 1), (0, None, 1), (10, [1.0, None], 1), (20, [1.0, float("nan")], 1), (30, [float("inf"), 1.0], 1),
        (40, [1.0, 1.0], None), (50, [], 1), (60, [0.0, 0.0], 1), (70, [1.0], 2), (80, [-1.0] * 6, 3), (90, [900.0] * 6, 3),
    ]
    rows = _clustered(150, 1)[1:] + odd + [(100, [0.5] * 6, 1)] * 40 + [(101, [0.5] * 6, 2)] * 40
    assert _found(spark, rows, 10) == _expected(rows, 10) != []
    assert _found(spark, rows[:0], 10) == _found(spark, odd[:5], 10) == _found(spark, [(0, [1.0], 1)], 10) == []


def test_large_scores_are_exact(spark):
    rows = [(i, [4e5 + i * 0.25, 3e5], i % 2) for i in range(40)]
    assert _found(spark, rows, 10) == _expected(rows, 10) != []


def test_leaves_without_a_match_are_left_out():
    """Far apart clusters: a narrow ring meets few of the leaves."""
    random = np.random.default_rng(3)
    rows = (random.standard_normal((40, 8)) * 50)[np.arange(8000) % 40] + random.standard_normal((8000, 8))
    longest = (rows * rows).sum(1).max()
    lifted = hard_negatives._lifted(rows, longest)
    tree, leaves = hard_negatives._grown(lifted, len(rows) * 10)
    ranges = [(np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)) for p, _ in tree]
    for node, _, distances, nearest in hard_negatives._dealt(tree, lifted):
        for below in np.unique(nearest):
            own = distances[nearest == below]
            ranges[node][0][:, below], ranges[node][1][:, below] = own.min(0), own.max(0)
    query = rows[0]
    scores = rows @ query
    low, high = scores.max() * 0.95, scores.max()
    near, far = (np.sqrt(query @ query + longest - 2 * np.array([s])) for s in (high, low))
    met = hard_negatives._met(tree, ranges, np.append(query, 0), near, far)
    assert set(hard_negatives._leaves(tree, lifted)[scores >= low]) <= set(met)
    assert len(met) < leaves / 2
