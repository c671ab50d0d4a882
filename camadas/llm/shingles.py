"""Sets of word shingles as sorted arrays of 64-bit hashes, computed in bulk."""

from __future__ import annotations

import numpy as np

#: Bytes of text hashed at a time; only a longer single text takes more.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each byte, A-Z like a-z; whether it is white space."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return mixed(codes + np.uint64(1)), space


def _powers(n: int, base: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and hash of each word; equal words hash equal wherever they stand."""
    value, space = _byte_values()
    blank = np.concatenate(([True], space[data], [True]))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * _powers(len(data), _BASE), out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * _powers(len(data), _INVERSE)[starts])


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``words`` words of each text.

    A to Z count as lower case; words are runs without white space. A text of
    fewer words is one shingle; one without words, or null, has none.
    """
    out: list[np.ndarray] = []
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) < SLICE):
            size += len(encoded[last]) + 1
            last += 1
        group = encoded[first:last]
        starts, hashes = _word_hashes(np.frombuffer(b" ".join(group), np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(g) + 1 for g in group)]))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = hashes[a:b]
            k = min(words, len(own))
            rolled = np.full(len(own) - k + 1 if k else 0, k, np.uint64)
            for i in range(k):
                rolled = rolled * np.uint64(_BASE) + own[i : len(own) - k + 1 + i]
            out.append(np.unique(mixed(rolled)))
        first = last
    return out
