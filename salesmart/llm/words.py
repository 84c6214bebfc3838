"""Word boundaries and 64-bit hashes of whole Arrow text columns, computed with numpy.

Texts stay UTF-8 bytes. A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; it never crosses a document. Work goes slice by slice, so memory follows
the slice size, or the longest text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Small enough for a processor's cache to hold a slice's arrays.
SLICE_BYTES = 256 << 10

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Powers:
    """Powers of one odd factor modulo 2**64, extended when a longer run is asked for."""

    def __init__(self, factor: np.uint64):
        self.factor = factor
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = self.values[-1:] * self.factor
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


POWERS, INVERSE_POWERS = Powers(BASE), Powers(BASE_INVERSE)


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * POWERS.upto(len(codes)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * INVERSE_POWERS.upto(len(prefix))[starts])


@dataclass
class Slice:
    """Some consecutive texts: their bytes, and where each text starts and the last one ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``slice_bytes``; a null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and the index of each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(part: Slice, lower: bool = False) -> Words:
    data = part.data
    space = SPACE[data]
    opens, closes = ~space, ~space
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    opens[1:] &= space[:-1] | edge[1:-1]
    closes[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    prefix = prefix_hash(BYTE_CODES[LOWER[data] if lower else data])
    return Words(starts, ends, span_hash(prefix, starts, ends), np.searchsorted(starts, part.offsets))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each document's distinct hashes of ``width`` consecutive words, sorted.

    A document with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    prefix = prefix_hash(words.hashes)
    for first, end in zip(words.bounds[:-1], words.bounds[1:]):
        if first == end:
            yield np.zeros(0, dtype=np.uint64)
            continue
        starts = np.arange(first, max(end - width, first) + 1)
        yield np.unique(span_hash(prefix, starts, np.minimum(starts + width, end)))
