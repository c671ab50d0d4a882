"""Remove text that repeats, byte for byte, what an earlier document holds.

The corpus is parsed into phrases that the text itself delimits. A rolling hash
of 16 bytes triggers a phrase wherever it is the smallest in some stretch of
``length`` bytes. So every string of that length holds a trigger, and equal
strings have the same one at the same place, whatever surrounds them.

1. Blocks of documents exchange the hashes of their triggers. A string can only
   repeat elsewhere if its trigger does, which most never do.
2. The phrases of shared triggers, each distinct one once per block, form a
   dictionary. Sorting the dictionary's suffixes by their first ``length``
   bytes (as 64-bit fingerprints) brings equal strings together and tells
   which of them an earlier document holds.
3. Each block follows its parse back from phrases to documents and cuts.

Both exchanges answer in the order they were asked, one bit per trigger or
suffix, so a block never ships positions, and a phrase that half the corpus
repeats is shipped once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camadas.llm.shared import materialized, stream_groups
from camadas.llm.shingles import mixed

#: Bytes of text in a block, about, and positions hashed at a time.
BLOCK, STRIDE = 4 << 20, 1 << 17
#: Bytes of text per bucket of the exchanges, about.
BUCKET = 6 << 20
TRIGGER = 16
#: Stands for a missing doc_id: later than every document that has one.
LAST = (1 << 63) - 1
_U = np.uint64


def rolling(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values, from hashes of runs twice as long each time."""
    power, span, run, out, done = 0x9E3779B97F4A7C15, 1, values, None, 0
    while True:
        if n & span:
            end = len(values) - done - span + 1
            out = run if out is None else out[:end] * _U(power) + run[done : done + end]
            done += span
        if span * 2 > n:
            return out
        run = run[:-span] * _U(power) + run[span:]
        power, span = power * power % (1 << 64), span * 2


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each run of ``n`` values."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - n + span], values[n - span :]) if n > span else values


def parse(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a block: first string, number of strings, trigger, content hash.

    A string is named by the position where its ``length`` bytes begin; none
    crosses the end of a document.
    """
    ends = np.cumsum(sizes)
    short = np.zeros(len(data) + 1, np.int32)
    np.add.at(short, np.maximum(ends - sizes, ends - length + 1), 1)
    np.add.at(short, ends, -1)
    whole = np.cumsum(short[:-1]) == 0
    value = mixed(np.arange(1, 257, dtype=_U))
    found = []
    for at in range(0, max(0, len(data) - length + 1), STRIDE):
        part = value[data[at : at + STRIDE + length - 1]]
        hashes = mixed(rolling(part, TRIGGER))
        place = np.arange(len(hashes), dtype=_U)
        smallest = _smallest(hashes & ~_U(0x3FFFF) | place, length - TRIGGER + 1) & _U(0x3FFFF)
        fine = whole[at : at + len(smallest)]
        begins = np.flatnonzero(np.concatenate(([True], (smallest[1:] != smallest[:-1]) | (fine[1:] != fine[:-1]))))
        count = np.diff(np.append(begins, len(smallest)))
        begins, count = begins[fine[begins]], count[fine[begins]]
        prints = rolling(part, length)
        content = mixed(prints[begins] + mixed(prints[begins + count - 1] + count.astype(_U)))
        # Hashed again: the smallest of many are all small, and would share a bucket.
        found.append((begins + at, count, mixed(hashes[smallest[begins].astype(np.int64)] + _U(1)), content))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, _U)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each count, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _pack(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array).tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class _Block:
    """A block of documents in order of doc_id, and its parse."""

    def __init__(self, row, length: int, buckets: int) -> None:
        self.ids, self.sizes = np.asarray(row.ids, np.int64), np.asarray(row.sizes, np.int64)
        self.data = _unpack(row.data, "u1")
        self.start, self.count, trigger, self.content = parse(self.data, self.sizes, length)
        self.doc = self.ids[np.searchsorted(np.cumsum(self.sizes), self.start, side="right")]
        self.triggers, self.which = np.unique(trigger, return_inverse=True)
        shift = _U(64 - buckets.bit_length() + 1)
        self.bucket = (self.triggers >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(self.triggers), np.int64)
        self.bounds = np.searchsorted(self.bucket, np.arange(buckets + 1))
        self.buckets, self.length = buckets, length

    def shared(self, answers: list) -> None:
        """Choose the dictionary: the first of each distinct phrase whose trigger
        stands in more than one document."""
        flags = np.zeros(len(self.triggers), bool)
        for a in answers:
            low, high = self.bounds[a["bucket"]], self.bounds[a["bucket"] + 1]
            flags[low:high] = np.unpackbits(np.frombuffer(a["answer"], np.uint8), count=high - low)
        first, last = np.full(len(flags), LAST), np.full(len(flags), -LAST)
        np.minimum.at(first, self.which, self.doc)
        np.maximum.at(last, self.which, self.doc)
        self.phrases = np.flatnonzero((flags | (first != last))[self.which])
        _, entry, self.entry_of = np.unique(self.content[self.phrases], return_index=True, return_inverse=True)
        order = np.argsort(self.bucket[self.which[self.phrases[entry]]], kind="stable")
        self.entries = self.phrases[entry[order]]
        self.entry_of = np.argsort(order, kind="stable")[self.entry_of]


def _answered(asked: DataFrame, answer) -> DataFrame:
    """asked(bucket, block, ...) -> block, answers: ``answer`` gets all rows of a
    bucket and returns one array of flags per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in stream_groups(batches, ["bucket"]):
            flags = answer(group)
            yield pd.DataFrame({"bucket": group["bucket"], "block": group["block"], "answer": [np.packbits(f).tobytes() for f in flags]})

    dealt = asked.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInPandas(run, "bucket int, block bigint, answer binary").groupBy("block").agg(
        F.collect_list(F.struct("bucket", "answer")).alias("answers")
    )


def _elsewhere(group: pd.DataFrame) -> list[np.ndarray]:
    """For each trigger of each block, whether another block has it."""
    own = [_unpack(d, "<u4") for d in group["data"]]
    _, which, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    return np.split(count[which] > 1, np.cumsum([len(o) for o in own])[:-1])


def _earlier(length: int):
    def answer(group: pd.DataFrame) -> list[np.ndarray]:
        """For each suffix of each phrase, whether an earlier document holds its string."""
        prints, docs, sizes = [], [], []
        value = mixed(np.arange(1, 257, dtype=_U))
        for row in group.itertuples(index=False):
            counts, text = _unpack(row.counts, "u1").astype(np.int64), value[_unpack(row.data, "u1")]
            spans = counts + length - 1
            prints.append(rolling(text, length)[_runs(np.cumsum(spans) - spans, counts)])
            docs.append(np.repeat(_unpack(row.docs, "<i8"), counts))
            sizes.append(len(docs[-1]))
        suffixes, doc = np.concatenate(prints), np.concatenate(docs)
        order = np.argsort(suffixes)
        begins = np.flatnonzero(np.concatenate(([True], suffixes[order[1:]] != suffixes[order[:-1]])))
        first = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(np.append(begins, len(order))))
        later = np.empty(len(order), bool)
        later[order] = first < doc[order]
        return np.split(later, np.cumsum(sizes)[:-1])

    return answer


def cut_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """documents(doc_id, text) -> doc_id, n_bytes, n_removed, removed, kept_sha256.

    Removes each UTF-8 byte that lies in a string of ``length`` bytes (32 to
    200) which also begins in a document with a smaller doc_id. removed:
    array<struct<start, end>> of byte offsets, maximal and in order. kept_sha256
    digests what remains. Judged on the input, not on what is left.

    A null text is empty. Documents that share an id do not count as earlier
    than each other; one without id comes after all that have one. Other
    columns are ignored.
    """
    if not 2 * TRIGGER <= length <= 200:
        raise ValueError("length must lie between 32 and 200")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int, bytes]] = []

        def closed() -> pd.DataFrame:
            waiting.sort(key=lambda w: w[0])
            return pd.DataFrame({
                "block": [place], "ids": [[i for i, _ in waiting]], "sizes": [[len(t) for _, t in waiting]],
                "data": [zstandard.compress(b"".join(t for _, t in waiting), 1)],
            })

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                waiting.append((doc_id, (text or "").encode("utf-8", "surrogatepass")))
                size += len(waiting[-1][1])
                if size >= BLOCK:
                    yield closed()
                    waiting, size, place = [], 0, place + 1
        if waiting:
            yield closed()

    rows = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc_id"), "text")
    blocks = materialized(rows.mapInPandas(pack, "block bigint, ids array<bigint>, sizes array<bigint>, data binary"))
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    buckets = 1 << max(3, (total // BUCKET).bit_length())

    def triggers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, length, buckets)
                short = (block.triggers >> _U(64 - buckets.bit_length() + 1 - 32) & _U(0xFFFFFFFF)).astype("<u4")
                own = np.flatnonzero(np.diff(block.bounds))
                yield pd.DataFrame({
                    "bucket": own, "block": row.block, "data": [_pack(short[block.bounds[b] : block.bounds[b + 1]]) for b in own],
                })

    def dictionary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, length, buckets)
                block.shared(row.answers)
                of = block.bucket[block.which[block.entries]]
                first = np.full(len(block.entries), LAST)
                np.minimum.at(first, block.entry_of, block.doc[block.phrases])
                start, count = block.start[block.entries], block.count[block.entries]
                bounds = np.searchsorted(of, np.arange(buckets + 1))
                own = np.flatnonzero(np.diff(bounds))
                parts = [slice(bounds[b], bounds[b + 1]) for b in own]
                yield pd.DataFrame({
                    "bucket": own, "block": row.block, "docs": [_pack(first[p]) for p in parts],
                    "counts": [_pack(count[p].astype("u1")) for p in parts],
                    "data": [_pack(block.data[_runs(start[p], count[p] + length - 1)]) for p in parts],
                })

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, length, buckets)
                block.shared(row.answers)
                yield _cut(block, row.verdicts)

    asked = blocks.mapInPandas(triggers, "bucket int, block bigint, data binary")
    known = materialized(_answered(asked, _elsewhere))
    none = F.array().cast("array<struct<bucket:int,answer:binary>>")
    informed = blocks.join(known, "block", "left").withColumn("answers", F.coalesce("answers", none))
    entries = informed.mapInPandas(dictionary, "bucket int, block bigint, docs binary, counts binary, data binary")
    verdicts = materialized(_answered(entries, _earlier(length)).withColumnRenamed("answers", "verdicts"))
    judged = informed.join(verdicts, "block", "left").withColumn("verdicts", F.coalesce("verdicts", none))
    result = judged.mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, kept_sha256 string"
    )
    return result.withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))


def _cut(block: _Block, verdicts: list) -> pd.DataFrame:
    """Apply the verdicts on the dictionary to every document of the block."""
    counts = block.count[block.entries]
    of = block.bucket[block.which[block.entries]]
    flags = np.zeros(counts.sum(), bool)
    bounds = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(of, np.arange(block.buckets + 1))]
    for v in verdicts:
        low, high = bounds[v["bucket"]], bounds[v["bucket"] + 1]
        flags[low:high] = np.unpackbits(np.frombuffer(v["answer"], np.uint8), count=high - low)
    first = np.full(len(counts), LAST)
    np.minimum.at(first, block.entry_of, block.doc[block.phrases])
    start, count = block.start[block.phrases], block.count[block.phrases]
    begins = np.cumsum(counts) - counts
    gone = flags[_runs(begins[block.entry_of], count)] | np.repeat(block.doc[block.phrases] > first[block.entry_of], count)
    strings = _runs(start, count)[gone]
    edge = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(edge, strings, 1)
    np.add.at(edge, strings + block.length, -1)
    covered = np.cumsum(edge[:-1]) > 0
    out, at = [], 0
    for doc_id, size in zip(block.ids.tolist(), block.sizes.tolist(), strict=True):
        own, text = covered[at : at + size], block.data[at : at + size]
        turns = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).reshape(-1, 2).tolist()
        out.append((doc_id, size, int(own.sum()), [{"start": a, "end": b} for a, b in turns], hashlib.sha256(text[~own].tobytes()).hexdigest()))
        at += size
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])
