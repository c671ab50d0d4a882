"""Chain operators against a plain-Python walk over small made-up graphs."""

import random

import pytest

from camadas.operators.graph import chain_depth, descendant_counts


def _walk_depth(parent):
    out = {}
    for node in parent:
        seen, cur, depth = {node}, node, 0
        while parent.get(cur) is not None:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                depth, cur = None, None
                break
            seen.add(cur)
        out[node] = (depth, cur)
    return out


def _walk_descendants(parent):
    total = {n: set() for n in parent}
    for node in parent:
        seen, cur = set(), parent.get(node)
        while cur is not None and cur not in seen:
            seen.add(cur)
            if cur != node:
                total[cur].add(node)
            cur = parent.get(cur)
    direct = {n: sum(1 for p in parent.values() if p == n) for n in parent}
    return {n: (direct[n], len(total[n])) for n in parent}


def _graphs():
    fixed = {"a": None, "b": "a", "c": "b", "d": "c", "e": "f", "f": "g", "g": "e", "h": "e", "i": None, "j": "i"}
    rng = random.Random(3)
    rand = {}
    for i in range(200):
        rand[f"n{i}"] = None if rng.random() < 0.1 else f"n{rng.randrange(200)}"
    rand = {k: (None if v == k else v) for k, v in rand.items()}
    return [fixed, rand]


@pytest.mark.parametrize("parent", _graphs())
def test_chain_depth_matches_walk(spark, parent):
    edges = spark.createDataFrame(list(parent.items()), "node string, parent string")
    got = {r.node: (r.depth, r.top) for r in chain_depth(edges).collect()}
    assert got == _walk_depth(parent)


@pytest.mark.parametrize("parent", _graphs())
def test_descendants_match_walk(spark, parent):
    edges = spark.createDataFrame(list(parent.items()), "node string, parent string")
    got = {r.node: (r.direct, r.total) for r in descendant_counts(edges).collect()}
    assert got == _walk_descendants(parent)


def _key(name):
    import unicodedata

    return " ".join(unicodedata.normalize("NFC", name).split()).lower() if name is not None else None


def _latest_links(spark, data_dir, label):
    import json

    rows = spark.read.parquet(f"{data_dir}/api_responses.parquet").collect()
    latest = {}
    for r in rows:
        if r.status_code != 200 or r.body is None:
            continue
        try:
            recs = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            rid = rec.get("Row ID")
            if rid is None:
                continue
            rank = (r.requested_at, r.response_id, i)
            if rid not in latest or rank > latest[rid][0]:
                latest[rid] = (rank, rec)
    owners = {}
    for rid, (_, rec) in latest.items():
        k = _key(rec.get("Nome"))
        if k:
            owners.setdefault(k, []).append(rid)
    parent = {}
    for rid, (_, rec) in latest.items():
        target = owners.get(_key(rec.get(label)) or "", [])
        parent[rid] = target[0] if len(target) == 1 and target[0] != rid else None
    return parent


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_employee_chains_match_walk(spark, data_root, data):
    from camadas.plans import employees

    data_dir = f"{data_root}/{data}"
    depth = {r.row_id: (r.depth, r.top_row_id) for r in employees.employees_management_depth(spark, data_dir).collect()}
    assert depth == _walk_depth(_latest_links(spark, data_dir, "Gerente"))
    reach = {r.row_id: (r.direct, r.total) for r in employees.employees_referral_reach(spark, data_dir).collect()}
    assert reach == _walk_descendants(_latest_links(spark, data_dir, "Indicado Por"))
