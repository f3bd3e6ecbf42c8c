"""Hashed word shingles of whole texts, worked out on NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Bytes of a text that are hashed at once; a slice ends with a word.
SLICE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Odd multipliers and a shift that spread 64-bit values (from the SplitMix64 generator).
SPREAD = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[0x20, 9, 10, 11, 12, 13]] = True
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    x = (x ^ x >> np.uint64(30)) * SPREAD[0]
    x = (x ^ x >> np.uint64(27)) * SPREAD[1]
    return x ^ x >> np.uint64(31)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (BASE, pow(BASE, -1, 1 << 64)))
        return self.up, self.down


POWERS = Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any run of bytes follows; see ``run_hashes``."""
    up, _ = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each start up to its end, the same wherever the run stands."""
    _, down = POWERS.upto(len(sums))
    return spread((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> Iterator[np.ndarray]:
    """The hashes of the words of a text in order, slice by slice; A-Z count as a-z."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + SLICE)
        end = space.start() if space else len(text)
        data = np.frombuffer(text[start:end].lower(), np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACES[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            yield run_hashes(prefix_hashes(data), edges[::2], edges[1::2])
        start = end


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct hashed word shingles of a text, sorted; A-Z count as a-z.

    A text of fewer words has one shingle of all its words, one without words
    none.
    """
    hashes = list(word_hashes(text))
    if not hashes:
        return np.zeros(0, np.uint64)
    word = np.concatenate(hashes)
    taken = min(words, len(word))
    mixed = np.full(len(word) - taken + 1, taken, np.uint64)
    for i in range(taken):
        mixed = spread(mixed * np.uint64(BASE) + word[i:i + len(mixed)])
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]
