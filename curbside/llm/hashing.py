"""Hashes of byte strings, words and word runs, computed on whole NumPy arrays."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
# Odd base of the rolling sums; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SHINGLE_WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (splitmix64)."""
    x = (x + U64(0x9E3779B97F4A7C15)).astype(U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mixed(np.arange(256, dtype=U64))
_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, remembered between calls."""
    known = _powers[base]
    if len(known) < n:
        size = 1 << (n - 1).bit_length()
        known = np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, base, U64)]), dtype=U64)
        _powers[base] = known
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Rolling sums of a byte array, from which :func:`span_hashes` takes any span."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal spans hash alike wherever they stand."""
    return mixed((sums[stops] - sums[starts]) * powers(INVERSE, len(sums))[starts])


_word_byte = np.zeros(256, bool)
_word_byte[ord("0") : ord("9") + 1] = _word_byte[ord("a") : ord("z") + 1] = _word_byte[128:] = True


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of a text: runs of letters, digits and non-ASCII."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.diff(_word_byte[data].astype(np.int8), prepend=0, append=0)
    return span_hashes(prefix_sums(data), np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words of a text, hashed, and how often each occurs.

    A text of one to four words is one run; a text without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words, np.zeros(0, np.int64)
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, U64)
    for i in range(size):
        runs = runs * U64(BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(runs), return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles; 0 if either is empty."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))
