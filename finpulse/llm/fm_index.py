"""A compressed full-text index over number sequences: the Burrows-Wheeler transform in a
wavelet matrix, searched backwards. All queries advance together, one array operation per step."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit string that counts the ones before any place; 1.5 bits for each bit held."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting prefixes of doubling length. ``text`` must end
    with a number that occurs nowhere else."""
    bits, n = int(text.max(initial=1)).bit_length(), len(text)
    step = max(1, min(62 // bits, n))  # so many numbers fit in one to begin with
    first = np.zeros(n, dtype=np.int64)
    for i in range(step):
        first <<= bits
        first[: n - i] += text[i:]
    rank = np.unique(first, return_inverse=True)[1].astype(np.int64)
    while rank.max(initial=0) < n - 1:
        following = np.zeros(n, dtype=np.int64)
        following[:-step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1].astype(np.int64)
        step *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    return order


class FmIndex:
    """Index of ``text``, whose numbers are 0 to ``size`` - 1; it must end with a number that
    occurs nowhere else."""

    def __init__(self, text: np.ndarray, size: int):
        self.order = suffix_array(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        column = text[self.order - 1]
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (column >> shift & 1).astype(np.uint8)
            zeros = int(len(bits) - bits.sum())
            self.levels.append((shift, Bits(bits), zeros))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        self.begin = np.zeros(size, dtype=np.int64)
        self.begin = self.descend(np.arange(size), self.begin)

    def extend(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that begin with ``number`` and go on as those of [low, high)."""
        begin = self.first[number] - self.begin[number]
        return begin + self.descend(number, low), begin + self.descend(number, high)

    def descend(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places down the wavelet matrix, along the bits of ``number``."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(number >> shift & 1, zeros + ones, at - ones)
        return at

    def repeated(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the streamed ``text`` at ``ends``, up to ``length``: which of
        the stretches of ``length`` numbers that end there the index holds at least twice, and
        their intervals. Stretches that have become unique are given up at once."""
        who = np.arange(len(ends))
        low, high = self.first[text[ends]], self.first[text[ends] + 1]
        for back in range(1, length):
            low, high = self.extend(text[ends[who] - back], low, high)
            still = high - low > 1
            who, low, high = who[still], low[still], high[still]
        return who, low, high
