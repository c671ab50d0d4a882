"""Pigeonhole near-duplicate pairing against an all-pairs check on small
random keys (short keys and a tiny alphabet make near matches common)."""

import random

import pytest

from camadas.operators.similarity import similar_pairs


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("seed,k", [(1, 2), (2, 2), (3, 1), (4, 3)])
def test_matches_all_pairs(spark, seed, k):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        n = rng.randrange(0, 9)
        rows.append((i, "".join(rng.choice("abc") for _ in range(n)), rng.randrange(3)))
    rows.append((300, None, 0))
    df = spark.createDataFrame(rows, "id bigint, key string, block int")
    got = {(r.id_a, r.id_b): r.distance for r in similar_pairs(df, "id", "key", "block", k).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] is not None and b[1] is not None and a[2] == b[2]:
                d = _lev(a[1], b[1])
                if d <= k:
                    want[(a[0], b[0])] = d
    assert got == want


def test_compressed_keys_are_not_broadcast(spark, tmp_path):
    """A file far smaller than the segments of its keys is joined by merging."""
    keys = spark.range(2000).selectExpr("id", "concat('name ', id % 40) as key", "cast(id / 4 as int) as block")
    keys.write.parquet(str(tmp_path / "keys"))
    pairs = similar_pairs(spark.read.parquet(str(tmp_path / "keys")), "id", "key", "block")
    assert pairs.count() == 500 * 6
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
