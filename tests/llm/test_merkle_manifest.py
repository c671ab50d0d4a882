"""Hash trees against a plain version, on small made-up rows."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from camadas.llm import merkle_manifest
from camadas.llm.merkle_manifest import leaf_digest, manifest, proof_digest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _up(nodes):
    return [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]


def _root_and_paths(nodes):
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((i % 2 == 1, nodes[i ^ 1] if i ^ 1 < len(nodes) else ""))
        nodes, at = _up(nodes), [i // 2 for i in at]
    return nodes[0], paths


def _expected(rows, changed):
    """doc_id, leaf, subroot, root, proof and the root after one row's change, for each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, _leaf(*row), _leaf(*changed(row)), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _root_and_paths([leaf[2] for leaf in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, over = _root_and_paths([trees[g][0] for g in names])
    out = []
    for g, above in zip(names, over, strict=True):
        for (*_, leaf, node, doc_id), path in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1], strict=True):
            for first, beside in path + above:
                node = _hash(beside, node) if first else _hash(node, beside)
            out.append((doc_id, leaf, trees[g][0], root, _hash(*[s for _, s in path + above]), node))
    return sorted(out, key=str)


def _changed(row):
    return (*row[:2], row[2] if row[2] is None or row[0] is None or row[0] % 7 else row[2] + 1, *row[3:])


def _found(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, lang string, n_chars long, text string, tree string, n int, rest int")
    later = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    columns = ["doc_id", "lang", "n_chars", "text"]
    found = manifest(table.repartition(3), "lang", "doc_id", leaf_digest(*columns), leaf_digest("doc_id", "lang", later, "text"))
    read = found.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof"), F.element_at("version", -1).alias("folded"))
    return sorted(map(tuple, read.collect()), key=str)


ODD = [(None, None, None, None), (5, None, 3, "é😀"), (1, "", 0, ""), (1, "", 0, ""), (7, "pt", None, None), (None, "pt", 1, "a"), (3, "PT", 1, "a:b")]


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 70, "b": 1, "é": 9, None: 17}, {str(i): 1 for i in range(9)}])
def test_every_hash_matches(spark, monkeypatch, levels, sizes):
    """Blocks of four leaves make trees of many blocks of small tables."""
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows = [(100 * k + i, g, i if i % 5 else None, f"text {i}") for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    assert _found(spark, rows) == _expected(rows, _changed)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 1)
    rows = ODD + [(7, "pt", 2, "x" * 1_000_000)] * 5
    assert _found(spark, rows) == _expected(rows, _changed)
    assert _found(spark, []) == []


def test_a_version_copies_one_path(spark):
    rows = [(i, "a", 1, "t") for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, n long, text string")
    found = manifest(table, "lang", "doc_id", leaf_digest("doc_id"), leaf_digest(F.col("doc_id") + 1)).collect()
    assert {len(r.version) for r in found} == {5} and {len(r.path) for r in found} == {4}
    assert all(r.version[-1] != r.root for r in found)
