"""A compressed full-text index over sequences of words, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

from salesmart.llm.suffixes import suffix_order


class Bits:
    """A packed bit sequence that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts a symbol before a position with one bit sequence per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        current = symbols
        for shift in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            bit = (current >> shift) & 1
            self.levels.append((shift, Bits(bit), int(len(bit) - bit.sum())))
            current = np.concatenate([current[bit == 0], current[bit == 1]])
        alphabet = np.arange(int(symbols.max()) + 1)
        self.opens = self.descend(alphabet, np.zeros(len(alphabet), dtype=np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.descend(symbol, at) - self.opens[symbol]


class FMIndex:
    """Burrows-Wheeler transform of positive symbols, in a wavelet tree."""

    def __init__(self, symbols: np.ndarray):
        self.order = np.concatenate([[len(symbols)], suffix_order(symbols)])
        ended = np.append(symbols, 0)
        self.tree = WaveletTree(ended[self.order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(ended))])

    def find(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``order`` that begin with the ``length`` symbols from each start."""
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), len(self.order), dtype=np.int64)
        for i in range(length - 1, -1, -1):
            symbol = symbols[starts + i]
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
        return low, high


def first_documents(symbols: np.ndarray, starts: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest document among the starts of an equal run of ``length`` symbols.

    ``symbols`` are positive, with 0 between texts. Each run is searched backwards in the index of them all;
    equal runs find the same range.
    """
    words = np.unique(symbols, return_inverse=True)[1] + 1
    index = FMIndex(words)
    low, high = index.find(words, starts, length)
    least = np.full(len(symbols) + 1, np.iinfo(np.int64).max)
    least[starts] = documents
    found, back = np.unique(low, return_inverse=True)
    ends = np.zeros(len(found), dtype=np.int64)
    ends[back] = high
    bounds = np.stack([found, ends], axis=1).ravel()
    sorted_documents = np.append(least[index.order], np.iinfo(np.int64).max)
    return np.minimum.reduceat(sorted_documents, bounds)[::2][back]
