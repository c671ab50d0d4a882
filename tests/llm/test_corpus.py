"""Corpus operators against brute-force versions, on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from camadas.llm import (
    decontamination,
    language,
    mixing,
    overlap_join,
    personal_data,
    range_coder,
    repeated_lines,
    repeated_text,
    sharding,
    token_store,
    vector_neighbours,
)
from camadas.llm.shared import materialized

WORDS = ["sol", "mar", "rio", "lua", "céu", "flor", "vento", "Pedra", "noite", "areia", "campo", "ponte"]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    base = [_text(i, 60) for i in range(12)]
    texts = [*base, base[0], base[0], base[1] + " fim", base[2][:200] + "\n" + base[3], base[3] + "\na\nb\nc", "x\na\nb\nc\na\nb\nc"]
    texts += [None, "", "  \n ", "sol", "Sol", "sol mar", _text(99, 5000), _text(99, 5000) + " fim", "ção 日本 😀 " * 9]
    out = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return [*out, out[0], (3, "other text under a used id", "s1"), (None, base[4], None), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With a column whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, size string, node int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _sorted(found):
    return sorted(found, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_shards_minimise_the_largest(docs, rows, empty):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    loads, of_text = defaultdict(int), defaultdict(set)
    for r in got:
        loads[r.shard] += r.size
        of_text[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    sizes = defaultdict(int)
    for _, t, _ in rows:
        sizes[t] += len((t or "").encode()) + 1
    assert max(loads.values()) <= max(max(sizes.values()), math.ceil(sum(sizes.values()) / 4) + max(sizes.values()))
    for shard in loads:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.assign_shards(empty).count() == 0


def test_shards_need_no_python_workers(spark, docs, monkeypatch):
    expected = {(r.doc_id, r.shard, r.slot) for r in sharding.assign_shards(docs, 4).collect()}
    table = materialized(docs)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert {(r.doc_id, r.shard, r.slot) for r in sharding.assign_shards(table, 4).collect()} == expected


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.training_positions(docs).collect()
    total = sum(r.size for r in got)
    assert total == sum(len((t or "").split()) for _, t, _ in rows)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.size * len(r.positions) for r in own) - target) <= max(r.size for r in own)
    assert all(0 <= p <= 1 for r in got for p in r.positions) and all(len(r.positions) <= 2 for r in got)
    mixed = mixing.mixed_corpus(docs, min_epochs=1.0)
    assert mixed.columns == docs.columns and mixed.count() >= len(rows) - 6
    assert mixing.mixed_corpus(empty).count() == 0


def test_mix_follows_its_schedule(spark):
    """Weights that rise to three times their start give twice the words, most of them late."""
    table = spark.range(4000).selectExpr("id as doc_id", "repeat('sol ', 1 + id % 7) as text", "if(id % 2 = 0, 'a', 'b') as source")
    schedule = {"weights": (1,), "ramps": ((1.0, 1.0), (1.0, 3.0)), "share": 0.9}
    got = mixing.training_order(table, **schedule).collect()
    target = {r.source: r.target for r in got}
    assert target["b"] == pytest.approx(2 * target["a"])
    for source, early in (("a", 1 / 2), ("b", 3 / 8)):
        words = sum(r.size for r in got if r.source == source for p in r.positions if p < 0.5)
        assert words == pytest.approx(early * target[source], abs=7)
    order = sorted((place, r.doc_id) for r in got for place in r.places)
    assert [place for place, _ in order] == list(range(len(order))) and len(order) > 3000
    assert [r.doc_id for r in mixing.mixed_corpus(table, **schedule).collect()] == [i for _, i in order]


def test_repeated_strings_are_cut(docs, rows, empty):
    last = repeated_text.LAST
    data = [(last if i is None else i, (t or "").encode()) for i, t, _ in rows]
    first = {}
    for i, t in data:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], last))
    expected = []
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        expected.append((None if i == last else i, len(t), sum(gone), hashlib.sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()))
    got = repeated_text.cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert _sorted(map(tuple, got)) == _sorted(expected)
    assert repeated_text.cut_repeats(empty).count() == 0


def test_passages_of_items_are_found(spark, docs, rows, empty):
    items = [(1, rows[0][1]), (2, "sol"), (3, None), (None, "!!"), (5, _text(99, 30)), (5, "nothing of this stands anywhere in the rows")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {(str(i), *split(t)[k : k + 10]) for i, t in items if split(t) for k in range(max(1, len(split(t)) - 9))}
    expected = []
    for i, t, _ in rows:
        own, hit, found = split(t), set(), set()
        for item, *w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k : k + len(w)] == w:
                    found.add(item)
                    hit |= set(range(k, k + len(w)))
        expected.append((i, len(own), len(hit), ",".join(sorted(found))))
    got = decontamination.find_passages(docs, bench).collect()
    assert _sorted((r.doc_id, r.n_words, len(r.hits), ",".join(r["items"])) for r in got) == _sorted(expected)
    assert decontamination.find_passages(empty, bench).count() == 0
    assert not any(r.hits for r in decontamination.find_passages(docs, bench.limit(0)).collect())


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_overlap_groups(docs, rows, empty, words, percent, monkeypatch):
    monkeypatch.setattr(overlap_join, "CHUNK", 300)  # meetings of several chunks
    sets = []
    for _, t, _ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        own = [w.replace("P", "p").replace("S", "s") for w in own]
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, (i, *_) in zip(group, rows, strict=True):
        if i is not None:
            ids[g].append(i)
    expected = [(i, len(s), min(ids[g], default=None)) for g, s, (i, *_) in zip(group, sets, rows, strict=True)]
    got = overlap_join.overlap_groups(docs, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert _sorted(map(tuple, got)) == _sorted(expected)
    assert overlap_join.overlap_groups(empty, words, percent).count() == 0


def test_a_text_of_one_shingle_meets_one_that_contains_it(spark):
    texts = ["a b c d e", "a b c d e f", "A b c d e"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = overlap_join.overlap_groups(table, words=5, percent=80).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0), (1, 2, 1), (2, 1, 0)]


def test_runs_of_lines(docs, empty):
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_runs(docs, 3).collect()}
    assert got[17].kept == "x" and got[17].n_removed == 6
    assert got[16].kept == "a\nb\nc" and got[16].n_removed == 1  # its first line is the whole text of document 3
    assert got[18].kept is None and got[19].kept == ""
    assert repeated_lines.drop_repeated_runs(empty).count() == 0


def test_long_passages_and_short_copies_are_repeated_runs(spark):
    long, half, other = _text(1, 50), _text(2, 25), _text(3, 25)
    texts = [f"a\n{long}\nb", f"c\n{long}\nd", f"{half}\n{other}\ne", f"f\n{half}\n{other}", f"g\n{half}\nh", "sol\nmar", "sol\nmar", "sol", "mar\nsol", "sol", _text(1, 49), _text(4, 49) + "\ni\nj", _text(4, 49) + "\nk\nl", long]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.kept) for r in repeated_lines.drop_repeated_runs(table).collect()}
    changed = {1: (1, "c\nd"), 3: (2, "f"), 6: (2, ""), 9: (1, ""), 13: (1, "")}
    assert got == {i: changed.get(i, (0, t)) for i, t in enumerate(texts)}


def test_vectors(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((150, 8))
    x[50:100] = x[:50] + r.standard_normal((50, 8)) * 0.1
    x[100:110] = x[0]
    data = [(i, v.tolist(), i % 2 if i < 140 else None) for i, v in enumerate(x)]
    data += [(200, None, 1), (201, [0.0] * 8, 1), (202, [math.nan] * 8, 1), (203, [None] * 8, 1), (204, [], 1), (None, x[0].tolist(), 0)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    label = np.array([d[2] if d[2] is not None else -1 - d[0] for d in data[:150]])
    near &= label[:, None] == label
    links = near.sum(1) - 1 + near[:, 0]
    links[140:] = 0
    near[140:] = near[:, 140:] = False
    smallest = np.arange(150)
    for _ in range(150):
        smallest = np.minimum(smallest, np.where(near, smallest, 150).min(1))
    got = {r.vec_id: r for r in vector_neighbours.near_duplicates(table).collect()}
    assert [got[i].component_id for i in range(150)] == smallest.tolist()
    assert len(got) == len(data)
    assert [got[i].n_links for i in range(150)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))
    assert vector_neighbours.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("options", [{"rounds": 3}, {"neighbours": 4}, {}])
def test_a_dense_group_hides_no_lost_pairs(spark, monkeypatch, options):
    monkeypatch.setattr(vector_neighbours, "CELL", 10)
    r = np.random.default_rng(5)
    x = r.standard_normal((601, 16))
    pairs = x[:200] + r.standard_normal((200, 16)) * 0.12
    dense = x[600] + r.standard_normal((400, 16)) * 0.02
    data = [(i, v.tolist(), 1) for i, v in enumerate([*x[:200], *pairs, *dense])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    cosine = (x[:200] * pairs).sum(1) / np.linalg.norm(x[:200], axis=1) / np.linalg.norm(pairs, axis=1)
    got = {r.vec_id: r.n_links for r in vector_neighbours.near_duplicates(table, **options).collect()}
    near = np.flatnonzero(cosine >= 0.98).tolist()
    assert len(near) > 100 and sum(got[i] == got[i + 200] == 1 for i in near) >= 0.99 * len(near)
    assert all(got[i] == 399 for i in range(400, 800))


def test_a_dense_cell_names_each_link_once(spark):
    r = np.random.default_rng(7)
    x = np.vstack([np.ones(16) + r.standard_normal((30, 16)) * 0.01, r.standard_normal((5, 16))])
    visits = spark.createDataFrame([(1, i, v.tolist()) for i, v in enumerate(x)], "cell long, node long, vector array<double>")
    found = vector_neighbours._compare(visits, 4, 0.98)
    links = {(r.node, r.other) for r in found.where("cosine >= 0.98").collect()}
    assert links == {(a, b) for a in range(30) for b in range(a + 1, 30)}
    assert found.where("cosine >= 0.98").count() == len(links)
    ways = vector_neighbours._both_ways(found, 0.98)
    assert {(r.node, r.other) for r in ways.where("cosine >= 0.98").collect()} == links | {(b, a) for a, b in links}
    assert ways.where("cosine < 0.98").groupBy("node").count().where("count >= 4").count() == 5


def test_tokens_round_trip(docs, rows, empty, spark, tmp_path):
    from os import environ

    from tokenizers import Tokenizer

    file = f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_store.write_tokens(docs, f"{tmp_path}/store", file)
    coded = [[*e.ids, 2] for e in Tokenizer.from_file(file).encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)]
    got = sorted(token_store.read_tokens(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    assert _sorted((r.doc_id, tuple(r.ids)) for r in got) == _sorted((i, tuple(c)) for (i, *_), c in zip(rows, coded, strict=True))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(i for i, *_ in rows if i is not None)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    token_store.write_tokens(empty, f"{tmp_path}/none", file)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_pieces_get_the_ids_of_whole_texts():
    from os import environ

    from tokenizers import Tokenizer

    with open(f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    words = [f"{a}{b}" for a in ("north", "Straße", "né", "слово", "J\u030c", "İs", "東京") for b in ("", "ern", "ли", ",", ".»", "—,", "'s", "'re,", "-2.5")]
    # Texts made up for the test.
    texts = [
        " ".join(words), "\n".join(words[::-1]), None, "", " ", "\n\n", "a\tb\u00a0c,\u2003d.", "(see: [it's] 'tis,'s) U.S. e.g.,x",
        "x" * 300 + "," * 300, " ".join(f"w{chr(97 + i % 26)}{'o' * (i // 26)}" for i in range(100)),
    ]
    marked = ["an <|endoftext|>, end<|startoftext|>.", *texts]
    expected = Tokenizer.from_str(definition)
    for some in (texts, marked, texts[2:6], [None], []):
        for column in (pa.array(some, pa.string()), pa.array(["skipped, ", *some], pa.string())[1:]):
            ids, lengths = token_store._Vocabulary(definition, 2).encode(column)
            coded = [[*expected.encode(t or "", add_special_tokens=False).ids, 2] for t in some]
            assert ids.tolist() == sum(coded, []) and lengths.tolist() == [len(c) for c in coded]
    vocabulary = token_store._Vocabulary(definition, 2)
    vocabulary.encode(pa.array(["the word, the word. the word; the word"]))
    assert sorted(p for p in vocabulary.known if p) == [" the", " word", ",", ".", ";", "the"]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 9000])
def test_range_coder(n):
    for ids in (np.zeros(n, int), np.random.default_rng(n).integers(0, 1 << 32, n), np.resize([5, 5, 9, 70000], n)):
        coded = range_coder.encode(ids)
        assert (range_coder.decode(coded) == ids).all()
    if n > 2000:
        with pytest.raises(ValueError, match="damaged"):  # the last byte is corrupted for the test
            range_coder.decode(coded[:-9] + bytes([coded[-9] ^ 255]) + coded[-8:])


def test_personal_data(spark):
    """The addresses and numbers are made up for the test."""
    text = "😀 ana.b@mail.example.com 10.0.0.256 10.0.0.255, 4111 1111 1111 1111; +55 (47) 3333-4444 a@b 4111111111111112"
    table = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 20000 + "a" * 20000)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    assert [personal_data.KINDS[s["rank"]] for s in got[1].base] == ["email", "ip", "card", "phone"]
    assert [text[s.start : s.end] for s in got[1].base][1:3] == ["10.0.0.255", "4111 1111 1111 1111"]
    assert not got[2].base and not got[3].base and not got[4].base
    shown = personal_data.find_personal_data(table).join(table, "doc_id").where("doc_id = 1")
    clean = shown.select(personal_data.redacted(shown.text, shown.base)).first()[0]
    assert clean == "😀 [email] 10.0.0.256 [ip], [card]; [phone] a@b 4111111111111112"
    assert personal_data.find_personal_data(table.limit(0)).count() == 0


def test_personal_data_without_its_mark(spark):
    """The addresses and numbers are made up for the test."""
    r = np.random.default_rng(8)
    texts = [f"sol {w}{i}@{w}.example.com mar +1 ({i + 200}) 555-{i + 1000} rio {r.integers(10**7, 10**8)} lua" for i, w in enumerate(r.choice(["ana", "rui", "eva"], 300))]
    odd = ["sol ana.b (at) mail (dot) example (dot) com mar", "rio 1 (212) 555-0199 lua", "sol 12345678 mar 2024-01-02 10 rio 300.400.500.600"]
    table = spark.createDataFrame(list(enumerate([*odd, *texts])), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    found = [[(personal_data.KINDS[s["rank"]], t[s.start : s.end]) for s in got[i].added] for i, t in enumerate(odd)]
    assert found == [[("email", "ana.b (at) mail (dot) example (dot) com")], [("phone", "1 (212) 555-0199")], []]
    assert not any(got[i].added for i in range(3, 303))


def test_every_example_of_personal_data_counts(spark):
    """Two refuted numbers among 100,000 confirmed ones; all are made up for the test."""
    few = {name: "if(id in (1, 2), 1, 0)" if name in ("glued", "dots") else "10" for name in personal_data.FEATURES}
    examples = spark.range(100_000).selectExpr(
        "id as row_key", "named_struct('start', 0, 'found', cast(id as string)) as c", "id not in (1, 2) as confirmed",
        *[f"{value} as {name}" for name, value in few.items()],
    )
    model, least = personal_data.fit(examples)
    kinds = examples.where("id in (1, 99999)").orderBy("row_key")
    assert [r.prediction for r in model.transform(kinds).collect()] == [0, 1] and least == 0.5


def test_languages(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 50")
    model = language.fit(table.where("doc_id % 5 > 0"))
    held = language.identify(table.where("doc_id % 5 = 0"), model).select("lang", "lang_pred", "lang_score").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.95 * len(held) and all(0 <= r.lang_score <= 1 for r in held)
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    nothing = language.fit(table.limit(0))
    assert {r.lang_pred for r in language.identify(table.limit(3), nothing).collect()} == {"und"}


def test_a_language_of_few_texts_in_many_copies_is_learned(spark):
    few = [(_text(i, 40), "pt") for i in range(5)]
    other = [(" ".join(np.random.default_rng(i).choice(["the", "house", "with", "which", "why", "shock"], 40)), "en") for i in range(50)]
    table = spark.createDataFrame(few * 4000 + other, "text string, lang string")
    assert [p.language for p in language.fit(table).profiles] == ["en", "pt"]
