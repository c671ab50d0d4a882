"""The published columns of the corpus queries, recomputed in plain Python."""

import hashlib
import math
import re
import zlib
from collections import defaultdict
from itertools import groupby

import pytest

from camadas.llm import queries, sharding
from camadas.llm.shared import order_hash

SHARED = " ".join(f"palavra{i}" for i in range(30))
# Made-up texts; the addresses and numbers in them belong to nobody.
TEXTS = [
    f"Olá {SHARED} fim", f"outro começo {SHARED}", f"outro começo {SHARED}", None, "", " \n", "céu",
    "write ana.b+c@exemplo.com.br, a@b or x@y.z.; 10.0.0.255 1.2.3.256 1.2.3.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 then +55 (11) 91234-5678, +1 23 😀 +999 12345678 1",
    "a@b.c" * 40 + " 5500000000000004", "one\ntwo\nthree\nfour", "zero\none\ntwo\nthree", "x " * 3000,
]
ROWS = [(i, (None, "b", "a", "é", "c")[i % 5], t) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, source string, text string"
    spark.createDataFrame(ROWS, columns).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [("q10", SHARED), ("q9", "Céu"), ("q2", "fim começo"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def shards_needed(sizes, capacity):
    shards, load = 1, 0
    for size in sizes:
        if load + size > capacity:
            shards, load = shards + 1, 0
        load += size
    return shards


def test_shard_sizes_and_checksums(spark, data):
    got = {r.doc_id: (r.size, r.text_crc32) for r in queries.document_shards(spark, data).collect()}
    assert got == {i: (len((t or "").encode()) + 1, t if t is None else zlib.crc32(t.encode())) for i, _, t in ROWS}


@pytest.mark.parametrize("shards", [3, 8])
def test_no_smaller_shard_is_possible(spark, shards):
    texts = [str(i % 45) * (1 + i * i % 45 % 23) for i in range(90)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    loads = defaultdict(int)
    for r in sharding.assign_shards(table, shards).collect():
        loads[r.shard] += r.size
    ordered = [r.text for r in table.select("text").distinct().orderBy(order_hash("text")).collect()]
    groups = [texts.count(t) * (len(t) + 1) for t in ordered]
    largest = max(loads.values())
    assert largest > max(groups) and shards_needed(groups, largest) <= shards < shards_needed(groups, largest - 1)


def test_mix_targets_follow_the_weights(spark, data):
    sizes = defaultdict(int)
    for _, source, text in ROWS:
        sizes[source] += len((text or "").split())
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(ordered)
    while open_:
        part = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if part * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else part * weight[s]
            left -= target[s] if full else 0
        open_ = open_ - full if full else set()
    got = queries.document_mix(spark, data).collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source], abs_tol=1e-6)
        assert r.taken in (0, r.size, 2 * r.size)
    first = sorted((r.first_place, r.first_position) for r in got if r.first_place is not None)
    assert first[0][0] == 0 and [p for _, p in first] == sorted(p for _, p in first)


def test_contamination_digests(spark, data):
    got = {r.doc_id: (r.n_items, r.items_sha256, r.contaminated) for r in queries.benchmark_contamination(spark, data).collect()}
    found = {0: "q10", 1: "q10", 2: "q10", 6: "q9"}
    assert got == {i: (int(i in found), sha(found.get(i, "")), i in found) for i, _, _ in ROWS}


def test_repeats_and_their_runs(spark, data):
    first, expected = {}, {}
    for i, _, text in ROWS:
        own = (text or "").encode()
        gone = bytearray(len(own))
        for k in range(len(own) - 49):
            if first.setdefault(own[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        expected[i] = (len(own), sum(gone), sum(1 for g, _ in groupby(gone) if g), sha(kept))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in queries.document_repeats(spark, data).collect()}
    assert got == expected and sum(n for _, _, n, _ in got.values()) > 1


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_personal_data_spans(spark, data):
    got = {r.doc_id: r for r in queries.document_personal_data(spark, data).collect()}
    for i, _, text in ROWS:
        spans = [
            (m.start(), order, m.end(), kind) for order, (kind, (pattern, holds)) in enumerate(KINDS.items())
            for m in re.finditer(pattern, text or "") if holds(m.group())
        ]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert got[i].base_sha256 == sha(",".join(listed)), (i, listed, got[i].spans)
        assert set(listed) <= set(got[i].spans.split(",")) | {""}
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [sum(s[3] == kind for s in spans) for kind in KINDS]


def test_what_is_left_without_repeated_lines(spark, data):
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_sha256) for r in queries.document_repeated_lines(spark, data).collect()}
    assert got[11] == (4, 3, sha("zero"))
    assert got[10] == (4, 0, sha(TEXTS[10])) and got[3][1:] == (0, sha("")) and got[2] == (1, 1, sha(""))
