"""Store a corpus as token ids and read it back.

Documents are range-sorted by doc_id, tokenized, closed with an end id and
written as segments: Parquet rows that hold the ids of a run of documents in
the format of ``range_coder``, beside the documents' ids and lengths. Segments
are written and read through Spark, so a store lies wherever Spark can write.

A tokenizer that drops white space treats each stretch between blanks by
itself, and most also part a word from the punctuation after it. Arrow finds the
distinct pieces of a text, and each is tokenized once per task.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.llm.range_coder import decode, encode
from camadas.llm.shared import give_back_memory

#: Ids in a segment, about: what one task holds in memory at a time. The coder is faster on long segments.
SEGMENT = 3_000_000
#: Distinct pieces that a task remembers.
MEMORY = 300_000
#: Texts tokenized at a time; the tokenizer's results take far more room than their ids.
BATCH = 500
#: Words that the tokenizer gets as one text: a call costs more than a word, and long texts cost more than their share.
JOINED = 16
SCHEMA = "part int, place int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"


class _Tokenizer:
    """A tokenizer, and where its texts can be cut without changing their ids."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        # Spark runs a task per core: threads of the tokenizer would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.blank, self.letter, self.mark = (np.zeros(256, bool) for _ in range(3))
        self.blank[list(b" \n")] = self.letter[list(string.ascii_letters.encode())] = True
        self.mark[[ord(c) for c in string.punctuation if c != "'" and self._parts_words(c)]] = True
        # Where every byte has a token and the last one of each word is marked, words can be told apart by their ids.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.closing = None
        if suffix and '"ByteLevel"' in definition and not any(t.isalpha() for t in self.added):
            vocabulary = self.tokenizer.get_vocab()
            self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _parts_words(self, mark: str) -> bool:
        """Whether a word always ends before this punctuation mark."""
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        return bool(split) and all(any(at == 1 for _, (at, _) in split(f"a{mark}{after}")) for after in ("", "a", "1", mark))

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts in a row, and how many come before the end of each text."""
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        first = self.blank[data]
        if not any(pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py() for token in self.added):
            first[1:] |= self.letter[data[:-1]] & self.mark[data[1:]]
        first = np.append(first, True)
        first[ends] = True
        starts = np.flatnonzero(first)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return pieces.dictionary_encode(), np.searchsorted(starts, ends[1:])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their numbers."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), BATCH):
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + BATCH], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32, sizes[-1].sum()))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, pieces: list[str]) -> tuple[list[str], pa.ListArray]:
        """The ids of distinct pieces, which come back in another order."""
        words = [p for p in pieces if p.strip(" \n").isalpha()] if self.closing is not None else []
        whole = len(words) // JOINED * JOINED
        groups = [words[at : at + JOINED] for at in range(0, whole, JOINED)]
        ids, sizes = self._encode_each([" ".join(g) for g in groups])
        if groups:
            closing = self.closing[ids]
            # A group in which some word has several closing ids is tokenized word by word.
            told = np.add.reduceat(closing, np.cumsum(sizes) - sizes, dtype=np.int64) == JOINED
            inside = np.repeat(told, sizes)
            ids, sizes = ids[inside], np.diff(np.flatnonzero(closing[inside]), prepend=-1)
            groups = [g for g, t in zip(groups, told.tolist(), strict=True) if t]
        told_apart = list(chain.from_iterable(groups))
        rest = list(set(pieces).difference(told_apart))
        more, their_sizes = self._encode_each(rest)
        offsets = np.cumsum(np.concatenate([[0], sizes, their_sizes])).astype(np.int32)
        return told_apart + rest, pa.ListArray.from_arrays(offsets, np.concatenate([ids, more]))


@lru_cache(maxsize=1)
def _loaded(definition: str) -> _Tokenizer:
    """Spark reuses its Python workers, so each loads a tokenizer once, not for every task."""
    return _Tokenizer(definition)


class _Vocabulary:
    """Ids of pieces of text, tokenized when first met."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer, self.end_id = _loaded(definition), end_id
        self.clear()

    def clear(self) -> None:
        self.known: dict[str | None, int] = {None: 0}
        self.coded = pa.array([[self.end_id]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed with the end id, and their numbers."""
        if len(self.known) > MEMORY:
            self.clear()
        pieces, upto = self.tokenizer.pieces(pc.fill_null(texts, "").cast(pa.large_string()))
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if new:
            new, coded = self.tokenizer.encode(new)
            self.known.update(zip(new, range(len(self.coded), len(self.coded) + len(new)), strict=True))
            self.coded = pa.concat_arrays([self.coded, coded])
        which = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        which = np.insert(which, upto, self.known[None])
        ends = np.cumsum(self.coded.value_lengths().to_numpy()[which])[upto + np.arange(len(upto))]
        return self.coded.take(pa.array(which)).flatten().to_numpy(), np.diff(ends, prepend=0)


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, order: tuple[str, ...] = ("doc_id", "text")
) -> None:
    """documents(doc_id, text) -> a store at ``path``, a folder that must not exist.

    ``tokenizer_file`` defines a tokenizer of the ``tokenizers`` library that
    drops white space; no special tokens are added. Each document is closed
    with ``end_id``; a null text is stored as an empty one. Documents are stored
    by the columns of ``order``, nulls first: by default those without id come
    first and rows that share an id follow each other in order of text. Other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, place = _Vocabulary(definition.value, end_id), 0
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate([w[2] for w in waiting])
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([place], pa.int32()), pa.array([len(ids)]),
                pa.array([[i for w in waiting for i in w[0]]], pa.list_(pa.int64())),
                pa.array([np.concatenate([w[1] for w in waiting])], pa.list_(pa.int64())), pa.array([encode(ids)]),
            ], ["part", "place", "n_tokens", "doc_ids", "lengths", "data"])

        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // SEGMENT)) + 1
            for first, last in pairwise([0, *changes.tolist(), batch.num_rows]):
                part = batch.slice(first, last - first)
                ids, lengths = vocabulary.encode(part["text"])
                waiting.append((part["doc_id"].to_pylist(), lengths, ids))
                if sum(len(w[2]) for w in waiting) >= SEGMENT:
                    yield closed()
                    waiting, place = [], place + 1
        if waiting:
            yield closed()
        del vocabulary, waiting
        give_back_memory()

    places = [f"_order{i}" for i in range(len(order))]
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", *[F.col(c).alias(p) for c, p in zip(order, places, strict=True) if c != "text"]
    )
    places = ["text" if c == "text" else p for c, p in zip(order, places, strict=True)]
    placed = rows.repartitionByRange(places[0]).sortWithinPartitions(*places)
    placed.select("doc_id", "text").mapInArrow(segments, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The store at ``path`` -> one row per document: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as little-endian
    32-bit integers) and, ``with_ids``, ids. A damaged block fails the read."""
    store = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select(
        F.col("part").alias("_part"), F.col("place").alias("_place"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"),
    )

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, lengths = decode(row.data), np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                own = [ids[e - n : e] for n, e in zip(lengths, ends, strict=True)]
                found = pd.DataFrame({
                    "part": row.part, "place": row.place, "doc_id": pd.array(row.doc_ids, "Int64"), "offset": ends - lengths,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(i.tobytes()) for i in own],
                })
                yield found.assign(ids=[i.astype(np.int64) for i in own]) if with_ids else found

    schema = "part int, place int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    read = store.select("part", "place", "doc_ids", "lengths", "data").mapInPandas(
        documents, schema + ", ids array<bigint>" * with_ids
    )
    return read.join(starts, (F.col("part") == F.col("_part")) & (F.col("place") == F.col("_place"))).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
