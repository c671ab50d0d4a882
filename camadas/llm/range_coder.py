"""An adaptive context-mixing range coder for sequences of ids.

A segment of ids is cut into blocks that are coded by themselves, each from a
fresh model state and with its own checksum, so one damaged block costs no
other. All blocks of a segment advance together, one id each per step, which
lets NumPy code thousands of ids at a time.

Three predictions are mixed for every id: what followed the last two ids in
this block, what followed the last one, and the id's frequency in the segment.
The weight of the first two comes from how often such a prediction has held so
far in the block, given how often it held before.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd

BLOCK = 1024
MAGIC = b"IDR1"
#: Bits of the order-0 frequencies, of the mixed distribution, of a context slot.
ORDER0, TOTAL, SLOTS = 20, 26, 10
_U = np.uint64
_LOW32 = _U(0xFFFFFFFF)


class _Mixer:
    """The adaptive state of all blocks: one lane per block, for order 2 and order 1."""

    def __init__(self, lanes: int) -> None:
        both = np.arange(2 * lanes).reshape(2, lanes)
        self.row, self.cell = both << SLOTS, both * 4
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.contexts = np.zeros((2, lanes), np.int64)
        # The id last seen after each context and, in two bits, how often it has held.
        self.table = np.full(2 * lanes << SLOTS, -4, np.int32)
        # How many predictions were made and, in the lower 16 bits, how many held.
        self.tallies = np.tile(np.array([8, 8, 9, 14]) << 16 | np.array([1, 3, 6, 12]), 2 * lanes)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids foreseen by order 2 and order 1, and the share of TOTAL each gets."""
        latest = self.last * 40503
        np.right_shift(latest + self.before * 30011, 3, out=self.contexts[0])
        np.right_shift(latest, 4, out=self.contexts[1])
        self.at = (self.contexts & (1 << SLOTS) - 1) + self.row
        packed = self.table.take(self.at)
        self.trust, self.guess = packed & 3, packed >> 2
        self.counts = self.cell + self.trust
        self.tally = self.tallies.take(self.counts)
        # Products stay below 2 ** 53, so quotients of doubles cut to integers are exact, and faster.
        held, made = self.tally & 0xFFFF, self.tally >> 16
        known = self.guess >= 0
        left = (1 << TOTAL) - (1 << ORDER0 + 1)
        first = (held[0] * left / made[0]).astype(np.int64) * known[0]
        second = (held[1] * (left - first) / made[1]).astype(np.int64)
        return self.guess, first, second * (known[1] & (self.guess[1] != self.guess[0]))

    def learn(self, symbol: np.ndarray) -> np.ndarray:
        """Take in the ids that came; tells which predictions held."""
        held = self.guess == symbol
        self.tallies[self.counts] = self.tally + held + (1 << 16)
        self.table[self.at] = (symbol << 2) + np.minimum(self.trust + 1, 3) * held
        self.before, self.last = self.last, symbol
        return held


def _order0(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2 ** ORDER0."""
    if len(counts) > 1 << ORDER0 - 1:
        raise ValueError("too many distinct ids in one segment")
    spare = (1 << ORDER0) - len(counts)
    scaled = counts.astype(np.int64) * spare // counts.sum() + 1
    scaled[scaled.argmax()] += (1 << ORDER0) - scaled.sum()
    return scaled


def encode(ids: np.ndarray) -> bytes:
    """Code a sequence of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return MAGIC + struct.pack("<QII", 0, BLOCK, 0)
    symbols, alphabet = pd.factorize(ids, sort=True)
    frequency = _order0(np.bincount(symbols))
    cumulative = np.concatenate(([0], np.cumsum(frequency)))
    lanes = -(-len(ids) // BLOCK)
    steps = np.zeros(lanes * BLOCK, np.int64)
    steps[: len(ids)] = symbols
    steps = np.ascontiguousarray(steps.reshape(lanes, BLOCK).T)[: min(BLOCK, len(ids))]
    low, span = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    words, filled, lane = np.zeros((lanes, len(steps) + 3), _U), np.zeros(lanes, np.int64), np.arange(lanes)
    mixer = _Mixer(lanes)
    for symbol in steps:
        _, wa, wb = mixer.predict()
        by_a, by_b = mixer.learn(symbol)
        both = wa + wb
        rest = (1 << TOTAL) - both
        start, end = cumulative.take(symbol) * rest >> ORDER0, cumulative.take(symbol + 1) * rest >> ORDER0
        begin = np.where(by_a, 0, np.where(by_b, wa, both + start)).view(_U)
        width = np.where(by_a, wa, np.where(by_b, wb, end - start)).view(_U)
        span >>= _U(TOTAL)
        moved = low + begin * span
        over = (moved < low).nonzero()[0]
        if len(over):
            words[over, filled[over]] += _U(1)  # column 0 stays free: a carry goes to the word before
        low, span = moved, span * width
        full = (span <= _LOW32).nonzero()[0]
        filled[full] += 1
        words[full, filled[full]] = low[full] >> _U(32)
        low[full] <<= _U(32)
        span[full] <<= _U(32)
    for half in (low >> _U(32), low & _LOW32):
        filled += 1
        words[lane, filled] = half
    words = words[:, : filled.max() + 1]
    for k in range(words.shape[1] - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> _U(32)
    keep = np.arange(words.shape[1]) <= filled[:, None]
    keep[:, 0] = False
    sums = [zlib.crc32(ids[i : i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]
    return b"".join((
        MAGIC, struct.pack("<QII", len(ids), BLOCK, len(alphabet)), alphabet.astype("<u4").tobytes(),
        frequency.astype("<u4").tobytes(), filled.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(),
        (words[keep] & _LOW32).astype("<u4").tobytes(),
    ))


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; ValueError names a damaged block."""
    if data[:4] != MAGIC:
        raise ValueError("not a coded segment")
    total, block, distinct = struct.unpack_from("<QII", data, 4)
    if not total:
        return np.zeros(0, "<u4")
    lanes, at = -(-total // block), 20
    parts = []
    for n in (distinct, distinct, lanes, lanes):
        parts.append(np.frombuffer(data, "<u4", n, at))
        at += 4 * n
    alphabet, frequency, filled, sums = parts
    stream = np.concatenate((np.frombuffer(data, "<u4", offset=at), np.zeros(4, "<u4"))).astype(_U)
    cumulative = np.concatenate(([0], np.cumsum(frequency, dtype=np.int64)))
    symbol_at = np.repeat(np.arange(distinct, dtype=np.int32), frequency)
    place = np.cumsum(filled, dtype=np.int64) - filled
    code, span = stream[place] << _U(32) | stream[place + 1], np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    place += 2
    out = np.zeros((min(block, total), lanes), np.int32)
    mixer = _Mixer(lanes)
    for step in range(len(out)):
        (a, b), wa, wb = mixer.predict()
        both = wa + wb
        rest = (1 << TOTAL) - both
        span >>= _U(TOTAL)
        value = np.minimum(code // span, _U((1 << TOTAL) - 1)).view(np.int64)
        by_a, plainly = value < wa, value >= both
        slot = np.ceil((np.maximum(value - both, 0) + 1 << ORDER0) / rest).astype(np.int64) - 1
        plain = symbol_at.take(slot, mode="clip")
        symbol = np.where(plainly, plain, np.where(by_a, a, b)).astype(np.int64)
        start, end = cumulative.take(plain) * rest >> ORDER0, cumulative.take(plain + 1) * rest >> ORDER0
        begin = np.where(plainly, both + start, np.where(by_a, 0, wa)).view(_U)
        width = np.where(plainly, end - start, np.where(by_a, wa, wb)).view(_U)
        mixer.learn(symbol)
        out[step] = symbol
        code -= begin * span
        span *= width
        full = (span <= _LOW32).nonzero()[0]
        code[full] = code[full] << _U(32) | stream[np.minimum(place[full], len(stream) - 1)]
        span[full] <<= _U(32)
        place[full] += 1
    ids = alphabet[np.ascontiguousarray(out.T).ravel()[:total]]
    for k, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[k * block : (k + 1) * block].tobytes()) != expected:
            raise ValueError(f"block {k} is damaged")
    return ids
