"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample. Text in that language needs few, long phrases. Phrases times
the bits it takes to point into the sample estimate the cross-entropy, and the
language with the smallest estimate wins.

The longest match is read off a suffix automaton of the sample, stored as one
table of transitions. Texts are parsed in blocks, thousands of blocks side by
side, one character of each at a time, so NumPy does the work whatever the
length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camadas.llm.shared import broadcast_if_small, give_back_memory

UNDETERMINED = "und"
#: Characters parsed as one block; a phrase ends at the end of its block.
BLOCK = 512
#: Blocks parsed side by side.
LANES = 16_384
CODEPOINTS = 0x110000


@dataclass(frozen=True)
class Profile:
    """One language: transitions[state + code] = 2 * next state + (a phrase ended)."""

    language: str
    transitions: np.ndarray
    start: int
    bits: float


@dataclass(frozen=True)
class LanguageModel:
    """codes[code point]: 0 for padding, 1 for what no sample holds, 2 for non-letters."""

    codes: np.ndarray
    profiles: tuple[Profile, ...]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return moves


def _profile(language: str, sample: np.ndarray, width: int) -> Profile:
    moves = suffix_automaton(sample)
    fresh = len(moves)  # the start state once a phrase has already ended
    first = np.full(width, 2 * fresh * width + 1, np.int64)
    for c, state in moves[0].items():
        first[c] = 2 * state * width + 1
    table = np.tile(first, (fresh + 1, 1))
    for state, out in enumerate(moves):
        if out:
            table[state, list(out)] = np.fromiter(out.values(), np.int64) * (2 * width)
    table[:, 0] = 2 * fresh * width
    return Profile(language, table.astype(np.int32).ravel(), fresh * width, float(np.log2(len(sample) + 2)))


def fit(labelled: DataFrame, sample_chars: int = 40_000, excerpt_chars: int = 500) -> LanguageModel:
    """labelled(text, lang) -> a model of every non-null lang.

    Learns from about ``sample_chars`` characters a language: excerpts of
    ``excerpt_chars`` from texts chosen by hash, each distinct text once. This
    bound is what reaches the driver; rows with a null text or lang are ignored.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Copies of a text are chosen together, so the rate goes by distinct texts.
    counts = rows.groupBy(F.col("lang").alias("_lang")).agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    wanted, grain = 2 * sample_chars / excerpt_chars, 1 << 40
    chosen = F.pmod(F.xxhash64("text"), F.lit(grain)) < F.lit(wanted * grain) / F.col("n")
    spot = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - excerpt_chars, F.lit(1))) + 1
    excerpts = (
        rows.join(broadcast_if_small(counts), F.col("lang") == F.col("_lang")).where(chosen)
        .groupBy("lang", F.xxhash64("text").alias("h"))
        .agg(F.first(F.substr("text", spot.cast("int"), F.lit(excerpt_chars))).alias("excerpt"))
        .toPandas().sort_values(["lang", "h"])
    )
    samples = {lang: " ".join(g)[:sample_chars] for lang, g in excerpts.groupby("lang")["excerpt"]}
    letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
    codes = np.full(CODEPOINTS, 2, np.uint16)
    codes[[i for i in range(CODEPOINTS) if chr(i).isalpha()]] = 1
    for code, c in enumerate(letters, 3):
        codes[[ord(x) for x in {c, c.upper()} if len(x) == 1]] = code
    width = len(letters) + 3
    return LanguageModel(codes, tuple(_profile(k, codes[_codepoints(s)], width) for k, s in samples.items()))


def _codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def phrase_counts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """The number of phrases of each text (row) under each language (column)."""
    counts = np.zeros((len(texts), len(model.profiles)))
    blocks: list[np.ndarray] = []
    owners: list[int] = []
    waiting = 0

    def parse() -> None:
        lanes = np.zeros((waiting, BLOCK), np.uint16)
        who, at = np.repeat(owners, [-(-len(b) // BLOCK) for b in blocks]), 0
        for b in blocks:
            n = -(-len(b) // BLOCK)
            lanes[at : at + n].ravel()[: len(b)] = b
            at += n
        columns = np.ascontiguousarray(lanes.T)
        for k, profile in enumerate(model.profiles):
            state = np.full(waiting, 2 * profile.start, np.int32)
            phrases = np.zeros(waiting, np.int32)
            for column in columns:
                state >>= 1
                state += column
                state = profile.transitions.take(state)
                phrases += state & 1
            np.add.at(counts[:, k], who, phrases)

    for i, text in enumerate(texts):
        codes = model.codes[_codepoints(text)]
        for start in range(0, len(codes), BLOCK * LANES):
            part = codes[start : start + BLOCK * LANES]
            blocks.append(part)
            owners.append(i)
            waiting += -(-len(part) // BLOCK)
            if waiting >= LANES:
                parse()
                blocks, owners, waiting = [], [], 0
    if waiting:
        parse()
    return counts


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score to ``documents`` (which needs a text column).

    lang_score is the winner's share of the languages' likelihoods. A text that
    is null or has no letter, and any text when the model knows no language,
    is ``und`` with score 0. Columns of these names are replaced.
    """
    plain = (model.codes, [(p.language, p.transitions, p.start, p.bits) for p in model.profiles])
    shared = documents.sparkSession.sparkContext.broadcast(plain)

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        codes, profiles = shared.value
        known = LanguageModel(codes, tuple(Profile(*p) for p in profiles))
        has_letter = text.notna().to_numpy()
        out = pd.DataFrame({"lang": [UNDETERMINED] * len(text), "score": 0.0})
        if known.profiles and has_letter.any():
            bits = phrase_counts(known, text[has_letter].tolist()) * [p.bits for p in known.profiles]
            best = bits.argmin(1)
            likelihood = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            out.loc[has_letter, "lang"] = np.array([p.language for p in known.profiles], object)[best]
            out.loc[has_letter, "score"] = 1 / likelihood.sum(1)
        give_back_memory()
        return out

    # A filter on the prediction would else be pushed below it, and each text be parsed twice.
    once = predict.asNondeterministic()
    guess = documents.withColumn("_guess", once(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))))
    return guess.withColumns({"lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score")}).drop("_guess")
