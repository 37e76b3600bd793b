"""Hashes of words and word shingles, computed on whole blocks of text with numpy.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D.
Its hash is a polynomial over random 64-bit values of its bytes, so it does
not depend on where the word stands. All operators that compare texts by
shingles take them from here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[~_WORD_BYTE] = 0
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = int(0x9E3779B97F4A7C15)
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            powers = np.full(size, base, dtype=np.uint64)
            powers[0] = 1
            tables.append(np.multiply.accumulate(powers))
        _powers = tables[0], tables[1]
    return _powers


def _hash_block(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _WORD_BYTE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    up, down = _powers_to(len(data))
    sums = np.add.reduceat(values[data] * up[: len(data)], starts)
    return starts, mix(sums * down[starts])


def hash_words(data: bytes, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash. ``fold_case`` lower-cases A-Z."""
    buffer = np.frombuffer(data, dtype=np.uint8)
    values = _FOLDED if fold_case else _VALUES
    found, at = [], 0
    while at < len(buffer):
        end = at + BLOCK_BYTES
        while end < len(buffer):  # a block ends at white space, never inside a word
            gap = np.flatnonzero(~_WORD_BYTE[buffer[end : end + BLOCK_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end += BLOCK_BYTES
        starts, hashes = _hash_block(buffer[at:end], values)
        found.append((starts + at, hashes))
        at = end
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate([s for s, _ in found]), np.concatenate([h for _, h in found])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def shingle_sets(
    texts: list[bytes], words: int, fold_case: bool = False
) -> Iterator[np.ndarray]:
    """Per text, the distinct hashes of its shingles of ``words`` words, ascending.

    A text with fewer words has one shingle, its whole sequence of words; a
    text without words has none.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        part = texts[at:end]
        starts, hashes = hash_words(b"\n".join(part), fold_case)
        first_bytes = np.cumsum([0, *(len(t) + 1 for t in part)])
        bounds = np.searchsorted(starts, first_bytes)
        full = max(0, len(hashes) - words + 1)
        sums = np.zeros(full, dtype=np.uint64)
        for i in range(words):
            sums += hashes[i : i + full] * _PLACES[i]
        sums = mix(sums)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            n = hi - lo
            if n >= words:
                yield distinct(sums[lo : hi - words + 1])
            elif n:
                short = (hashes[lo:hi] * _PLACES[:n]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(n)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
        at = end


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two ascending arrays of distinct values; 0 if either is empty."""
    if not len(a) or not len(b):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)
