"""Hashed word shingles of a text, computed on its bytes.

Words are runs without the space and the controls 9 to 13; A-Z count as a-z. Every shingle is a
64-bit hash.
"""

from __future__ import annotations

import numpy as np

_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_rng = np.random.default_rng(5)
_VALUES = _rng.integers(0, 2 ** 64, 256, dtype=np.uint64)
_ORDER = _rng.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 2 ** 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(pow(_BASE, -1, 2 ** 64), size, 2 ** 64))])
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the length in bytes of each word, in order."""
    data = np.frombuffer(text.encode().translate(_FOLD), np.uint8)
    inside = np.concatenate([[False], data != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = _powers.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), ends - starts


def measured_shingles(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words, sorted by hash, and the letters (bytes) in each.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    words, lengths = _words(text or "")
    if not len(words):
        return words, lengths
    width = min(size, len(words))
    n = len(words) - width + 1
    total, letters = np.full(n, width, np.uint64), np.zeros(n, np.int64)
    for k in range(width):
        total += words[k:k + n] * _ORDER[k]
        letters += lengths[k:k + n]
    hashes, first = np.unique(mix(total), return_index=True)
    return hashes, letters[first]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted by hash."""
    return measured_shingles(text, size)[0]


def signature(hashes: np.ndarray) -> bytes:
    """A bit for each of 64 or more places, at least as many as there are shingles: whether an odd
    number of them falls there.

    Two sets differ in at least as many shingles as their signatures differ in bits. The number of
    places is a power of two, so a longer signature folds into a shorter one.
    """
    places = 1 << max(6, (len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(signatures: list[bytes], width: int) -> np.ndarray:
    """The signatures as rows of ``width`` bytes, the shortest length among them."""
    rows = np.empty((len(signatures), width // 8), np.uint64)
    for i, s in enumerate(signatures):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0)
    return rows
