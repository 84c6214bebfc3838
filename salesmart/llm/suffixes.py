"""Find equal runs of symbols by sorting suffixes with a difference cover."""

from __future__ import annotations

import numpy as np


def named(*columns: np.ndarray) -> np.ndarray:
    """Number the rows of some columns of small non-negative integers, from 0, in their sorting order."""
    key = columns[0]
    for column in columns[1:]:
        high, low = int(key.max()) + 1, int(column.max()) + 1
        if high * low >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * low + column
    return np.unique(key, return_inverse=True)[1]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of positive integers, in sorting order.

    Positions 1 and 2 modulo 3 are a difference cover. Their triples are sorted and named; where names
    repeat, the sequence of names is sorted in the same way. The ranks found so sort the remaining suffixes
    and place them among the others.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    text = np.concatenate([symbols, np.zeros(3, dtype=np.int64)]).astype(np.int64)
    # With n = 1 modulo 3, the empty suffix ends the first half of the sample.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = named(text[sample], text[sample + 1], text[sample + 2]) + 1
    if names.max() < len(sample):
        order = suffix_order(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    placed = sample[order]
    placed = placed[placed < n]
    ones, twos, rest = placed[placed % 3 == 1], placed[placed % 3 == 2], np.arange(0, n, 3)
    top = len(sample) + 1
    after_one = text[:n] * top + rank[1:n + 1]
    rest = rest[np.argsort(after_one[rest])]
    pairs = text[:n] * (int(text.max()) + 1) + text[1:n + 1]
    if int(pairs.max() + 1) * top >= 1 << 62:
        pairs = np.unique(pairs, return_inverse=True)[1]
    after_two = pairs * top + rank[2:n + 2]
    before = np.searchsorted(after_one[ones], after_one[rest]) + np.searchsorted(after_two[twos], after_two[rest])
    out = np.full(n, -1, dtype=np.int64)
    out[before + np.arange(len(rest))] = rest
    out[out < 0] = placed
    return out


def first_documents(symbols: np.ndarray, starts: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest document among the starts of an equal run of ``length`` symbols.

    ``symbols`` are positive, with 0 between texts. After sorting, equal runs are neighbours, so each run is
    compared with the one before it.
    """
    owner = np.full(len(symbols), -1, dtype=np.int64)
    owner[starts] = np.arange(len(starts))
    sequence = owner[suffix_order(symbols + 1)]
    sequence = sequence[sequence >= 0]
    at = starts[sequence]
    differs = np.zeros(len(at), dtype=bool)
    differs[:1] = True
    # Several symbols are compared at once, as one number; the last group may overlap the one before.
    bits = int(symbols.max()).bit_length()
    width = min(63 // bits, length)
    packed = np.zeros(len(symbols) - width + 1, dtype=np.int64)
    for i in range(width):
        packed = packed << bits | symbols[i:len(packed) + i]
    for i in [*range(0, length - width, width), length - width]:
        column = packed[at + i]
        differs[1:] |= column[1:] != column[:-1]
    firsts = np.flatnonzero(differs)
    least = np.minimum.reduceat(documents[sequence], firsts)
    out = np.empty(len(starts), dtype=np.int64)
    out[sequence] = np.repeat(least, np.diff(np.append(firsts, len(at))))
    return out
