"""Fingerprints of substrings, and word shingles of texts as sets of them."""

from __future__ import annotations

import numpy as np

from sheaf.llm.words import utf8

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BLOCK_WORDS = 1 << 16  # words fingerprinted at once, which bounds the arrays for long texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype="uint64") * np.uint64(MULTIPLIER))
_powers = np.ones((2, 1), "uint64")


def powers(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the multiplier and of its inverse, modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full((2, size), [[MULTIPLIER], [INVERSE]], "uint64")
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype="uint64")
    return _powers


class Fingerprints:
    """64-bit fingerprints of any substrings of some bytes.

    A fingerprint is a polynomial over the substring's bytes, read off as a difference of
    running sums, so its cost doesn't depend on the substring's length.
    """

    def __init__(self, data: bytes):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum(BYTE_VALUES[np.frombuffer(data, "uint8")] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.down[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. For arrays as short as a text, sorting beats numpy's own hashing."""
    values = np.sort(values)
    first = np.ones(len(values), "bool")
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def n_common(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two sorted sets share."""
    both = np.concatenate((one, other))
    both.sort(kind="stable")  # merges the two sorted halves
    return int(np.count_nonzero(both[1:] == both[:-1]))


def lower_words(text: str | None) -> list[bytes]:
    """Words of the text with A-Z lower-cased."""
    return utf8(text).lower().split()


def word_shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words.

    Fewer words form one run; no words form none.
    """
    size = min(size, len(words))
    if not size:
        return np.empty(0, "uint64")
    found = []
    for at in range(0, len(words) - size + 1, BLOCK_WORDS):
        block = words[at : at + BLOCK_WORDS + size - 1]
        lengths = np.fromiter(map(len, block), "int64", len(block))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(block) - size + 1]
        found.append(Fingerprints(b" ".join(block)).of(starts, ends[size - 1 :]))
    return distinct(np.concatenate(found))
