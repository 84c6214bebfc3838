"""Remove what a document repeats from documents with smaller keys: runs of 50 bytes, or of 50 words.

Documents are dealt into blocks. Every run of 50 units (bytes or words) is represented by its anchor, the
smallest hash of a few units inside it, so equal runs have equal anchors. Neighbouring runs mostly share one
and form a segment. Blocks exchange packed arrays with shards of anchors:

1. each block sends its anchors, and learns which ones other documents have too;
2. it sends the segments of those to the anchor's shard, where an index over the shard's segments finds the
   smallest document of every run, and the shard answers with the runs to remove;
3. each block removes the units that these runs cover.

An anchor with more than ``hot_segments`` segments would fill its shard. Its runs are sent on their own to
shards of their full hashes instead, once per block, so no shard grows with one passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import fm_index, suffixes
from salesmart.llm.words import BYTE_CODES, Slice, mix, prefix_hash, slices, span_hash, words_of

RUN = 50
BLOCK_BYTES = 4 << 20
HOT_SEGMENTS = 5000
HASH_TABLE_BITS = 22
#: Half of a 64-bit value holds the position, the other half the hash.
POSITION_BITS = np.uint64(32)

FirstDocuments = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass
class Kind:
    """What a text is cut into, how many units an anchor hashes, and how equal runs are found."""

    by_words: bool
    anchor_units: int
    first_documents: FirstDocuments


BYTES = Kind(False, 16, suffixes.first_documents)
WORDS = Kind(True, 6, fm_index.first_documents)


@dataclass
class Units:
    """A slice's symbols, each document's first symbol, and the byte spans of words."""

    part: Slice
    symbols: np.ndarray
    bounds: np.ndarray
    prefix: np.ndarray
    spans: tuple[np.ndarray, np.ndarray] | None


def units_of(part: Slice, kind: Kind) -> Units:
    if kind.by_words:
        words = words_of(part)
        symbols = (words.hashes >> np.uint64(32)).astype(np.uint32)
        return Units(part, symbols, words.bounds, prefix_hash(words.hashes), (words.starts, words.ends))
    return Units(part, part.data, part.offsets, prefix_hash(BYTE_CODES[part.data]), None)


@dataclass
class Segments:
    """Neighbouring runs with one anchor: its hash, their document, the first run's start and their number."""

    anchors: np.ndarray
    documents: np.ndarray
    starts: np.ndarray
    runs: np.ndarray


def segments_of(units: Units, kind: Kind) -> Segments:
    n, k = len(units.symbols), kind.anchor_units
    lengths = np.maximum(np.diff(units.bounds) - RUN + 1, 0)
    if not lengths.any():
        return Segments(*(np.zeros(0, dtype) for dtype in (np.uint64, np.int64, np.int64, np.int64)))
    at = np.arange(n - k + 1)
    grams = span_hash(units.prefix, at, at + k)
    # The position breaks ties, to the left, so equal runs choose the same place.
    least = (grams >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    width, reach = RUN - k + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n - RUN + 1], least[width - reach:][:n - RUN + 1])
    chosen = least.astype(np.uint32)
    ends = units.bounds[:-1] + lengths
    edges = np.unique(np.concatenate(
        [np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, units.bounds[:-1][lengths > 0], ends[lengths > 0]]))
    starts, runs = edges[:-1], np.diff(edges)
    documents = np.searchsorted(units.bounds, starts, side="right") - 1
    inside = starts < ends[documents]
    starts, runs, documents = starts[inside], runs[inside], documents[inside]
    return Segments(mix(grams[chosen[starts]]), documents, starts, runs)


def ordered(table: pa.Table) -> pa.Table:
    """A block's rows in one order, whatever order the shuffle brought them in."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()


def block_parts(table: pa.Table, kind: Kind) -> Iterator[tuple[np.ndarray, Units]]:
    ids = table.column("id").to_numpy()
    for chunk in table.column("text").chunks:
        for part in slices(chunk):
            yield ids[part.first_row:part.first_row + len(part)], units_of(part, kind)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that some keys belong to, and the places of these keys, in their order."""
    return places_of((keys % np.uint64(shards)).astype(np.int64))


def places_of(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of some non-negative numbers, and the places that hold it, in their order."""
    order = np.argsort(numbers, kind="stable")
    first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    for places in np.split(order, first[1:]) if len(order) else []:
        yield int(numbers[places[0]]), places


def found_in(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys that stand among sorted, distinct hashes, and where they stand there.

    A table of the hashes' first bits rules out most other keys before the search.
    """
    first_bits = np.uint64(64 - HASH_TABLE_BITS)
    table = np.zeros(1 << HASH_TABLE_BITS, dtype=bool)
    table[hashes >> first_bits] = True
    maybe = np.flatnonzero(table[keys >> first_bits])
    place = np.minimum(np.searchsorted(hashes, keys[maybe]), len(hashes) - 1)
    same = hashes[place] == keys[maybe]
    return maybe[same], place[same]


def rows_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def block_anchors(parts: list[Segments]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct anchors, how many segments have each, and each segment's place among them."""
    every = np.concatenate([part.anchors for part in parts]) if parts else np.zeros(0, np.uint64)
    anchors, back, counts = np.unique(every, return_inverse=True, return_counts=True)
    return anchors, counts, back


def drop_repeats(
    df: DataFrame,
    kind: Kind,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hot_segments: int = HOT_SEGMENTS,
) -> DataFrame:
    """Remove every unit covered by a run of 50 that also starts in a document with a smaller key.

    Runs are judged on the input; they never cross documents, and overlapping ones count. Returns ``key``,
    ``n_units``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``: the bytes that are left,
    or the words that are left, joined by single spaces, as UTF-8. A null text counts as empty. Keys are
    integers; a null key counts as the smallest. Rows with equal keys don't remove each other's text.
    """
    null_key = np.iinfo(np.int64).min
    documents = df.select(F.coalesce(F.col(key).cast("long"), F.lit(null_key)).alias("id"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // block_bytes + 1
    blocks = documents.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("block"), "id", "text").groupBy("block")

    anchor_rows = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()),
                             ("counts", pa.binary())])

    def send_anchors(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        anchors, counts, _ = block_anchors([segments_of(units, kind) for _, units in block_parts(ordered(table), kind)])
        return rows_table([(shard, block, anchors[at].tobytes(), counts[at].astype(np.uint32).tobytes())
                           for shard, at in by_shard(anchors, shards)], anchor_rows)

    state_rows = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("states", pa.binary())])

    def find_shared(table: pa.Table) -> pa.Table:
        """State of each anchor: 0 in one place only, 1 shared, 2 hot."""
        every = joined(table.column("anchors"), np.uint64)
        _, back = np.unique(every, return_inverse=True)
        totals = np.bincount(back, weights=joined(table.column("counts"), np.uint32))[back]
        states = (totals > 1).astype(np.uint8) + (totals > hot_segments)
        ends = np.cumsum([len(one) // 8 for one in table.column("anchors").to_pylist()])[:-1]
        shard = table.column("shard")[0].as_py()
        return rows_table([(block, shard, one.tobytes()) for block, one in
                           zip(table.column("block").to_pylist(), np.split(states.astype(np.uint8), ends))], state_rows)

    segment_rows = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()),
                              ("texts", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()),
                              ("runs", pa.binary()), ("symbols", pa.binary()), ("hashes", pa.binary()), ("firsts", pa.binary())])

    def send_segments(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows_table([], segment_rows)
        block, rows = table.column("block")[0].as_py(), []
        parts = [(ids, units, segments_of(units, kind)) for ids, units in block_parts(ordered(table), kind)]
        anchors, _, back = block_anchors([segments for _, _, segments in parts])
        states = np.zeros(len(anchors), np.uint8)
        told = dict(zip(answers.column("shard").to_pylist(), answers.column("states").to_pylist()))
        for shard, at in by_shard(anchors, shards):
            states[at] = np.frombuffer(told[shard], np.uint8)
        sent, hot, hot_ids, done = [], [], [], 0
        for ids, units, found in parts:
            state = states[back[done:done + len(found.anchors)]]
            done += len(found.anchors)
            at = np.flatnonzero(state == 1)
            starts, lengths = found.starts[at], found.runs[at] + RUN - 1
            sent.append((
                found.anchors[at], span_hash(units.prefix, starts, starts + lengths), ids[found.documents[at]],
                (starts - units.bounds[found.documents[at]]).astype(np.uint32), found.runs[at].astype(np.uint8),
                units.symbols[spread(starts, lengths)],
            ))
            many = np.flatnonzero(state == 2)
            starts = spread(found.starts[many], found.runs[many])
            hot.append(span_hash(units.prefix, starts, starts + RUN))
            hot_ids.append(np.repeat(ids[found.documents[many]], found.runs[many]))
        keys, *columns, symbols = map(np.concatenate, zip(*sent))
        packer = zstandard.ZstdCompressor(level=1)
        lengths = columns[-1].astype(np.int64) + RUN - 1
        begins = np.cumsum(lengths) - lengths
        for shard, at in by_shard(keys, shards):
            rows.append((shard, block, (keys[at] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         *(column[at].tobytes() for column in columns),
                         packer.compress(symbols[spread(begins[at], lengths[at])].tobytes()), b"", b""))
        if sum(map(len, hot)):
            hashes, ids = np.concatenate(hot), np.concatenate(hot_ids)
            order = np.lexsort((ids, hashes))
            order = order[np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))]
            hashes, ids = hashes[order], ids[order]
            rows += [(shard, block, *[b""] * 6, hashes[at].tobytes(), ids[at].tobytes())
                     for shard, at in by_shard(hashes, shards)]
        return rows_table(rows, segment_rows)

    answer_rows = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("starts", pa.binary()),
                             ("runs", pa.binary()), ("hashes", pa.binary()), ("firsts", pa.binary())])

    def find_runs(table: pa.Table) -> pa.Table:
        symbol = np.uint32 if kind.by_words else np.uint8
        anchors, texts, ids, starts, runs = (
            joined(table.column(name), dtype) for name, dtype in
            (("anchors", np.uint32), ("texts", np.uint64), ("ids", np.int64), ("starts", np.uint32), ("runs", np.uint8)))
        packed = filter(None, table.column("symbols").to_pylist())
        symbols = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, packed)), dtype=symbol)
        owners = np.repeat(np.array(table.column("block").to_pylist(), dtype=np.int64),
                           [len(one) // 8 for one in table.column("ids").to_pylist()])
        firsts = first_per_run(anchors, texts, ids, runs.astype(np.int64), symbols, kind.first_documents)
        removed = firsts < np.repeat(ids, runs)
        segment = np.repeat(np.arange(len(ids)), runs)
        place = np.arange(len(removed)) - np.repeat(np.cumsum(runs, dtype=np.int64) - runs, runs)
        opens = removed & np.concatenate([[True], ~removed[:-1] | (segment[1:] != segment[:-1])])[:len(removed)]
        first = np.flatnonzero(opens)
        length = np.add.reduceat(removed, first).astype(np.uint32) if len(first) else np.zeros(0, np.uint32)
        segment, begins = segment[first], starts[segment[first]] + place[first].astype(np.uint32)
        rows = []
        for block, at in places_of(owners[segment]):
            rows.append((block, ids[segment[at]].tobytes(), begins[at].tobytes(), length[at].tobytes(), b"", b""))
        hashes, held = joined(table.column("hashes"), np.uint64), joined(table.column("firsts"), np.int64)
        if len(hashes):
            distinct, back = np.unique(hashes, return_inverse=True)
            least = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(least, back, held)
            done = 0
            for block, sent in zip(table.column("block").to_pylist(), table.column("hashes").to_pylist()):
                at = slice(done, done + len(sent) // 8)
                done = at.stop
                rows.append((block, b"", b"", b"", sent, least[back[at]].tobytes()))
        return rows_table(rows, answer_rows)

    out_rows = pa.schema([("id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()),
                          ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows_table([], out_rows)
        ids, starts, runs, hashes, firsts = (
            joined(answers.column(name), dtype) for name, dtype in
            (("ids", np.int64), ("starts", np.uint32), ("runs", np.uint32), ("hashes", np.uint64), ("firsts", np.int64)))
        order = np.argsort(ids, kind="stable")
        ids, starts, runs = ids[order], starts[order].astype(np.int64), runs[order].astype(np.int64)
        order = np.argsort(hashes)
        hashes, firsts = hashes[order], firsts[order]
        rows = []
        for own, units in block_parts(ordered(table), kind):
            change = np.zeros(len(units.symbols) + 1, dtype=np.int64)
            for i, (low, high) in enumerate(zip(np.searchsorted(ids, own), np.searchsorted(ids, own, side="right"))):
                begins = units.bounds[i] + starts[low:high]
                np.add.at(change, begins, 1)
                np.add.at(change, begins + runs[low:high] + RUN - 1, -1)
            if len(hashes):
                lengths = np.maximum(np.diff(units.bounds) - RUN + 1, 0)
                every = spread(units.bounds[:-1], lengths)
                keys = span_hash(units.prefix, every, every + RUN)
                at, place = found_in(keys, hashes)
                begins = every[at[firsts[place] < np.repeat(own, lengths)[at]]]
                np.add.at(change, begins, 1)
                np.add.at(change, begins + RUN, -1)
            gone = np.cumsum(change[:-1]) > 0
            for i, (low, high) in enumerate(zip(units.bounds[:-1].tolist(), units.bounds[1:].tolist())):
                here = gone[low:high]
                spans = int(np.count_nonzero(here[1:] & ~here[:-1])) + int(here[:1].any())
                rows.append((int(own[i]), high - low, int(here.sum()), spans, kept(units, low, ~here)))
        return rows_table(rows, out_rows)

    def ddl(schema: pa.Schema) -> str:
        return ", ".join(f"{one.name} {'binary' if one.type == pa.binary() else 'long'}" for one in schema)

    states = blocks.applyInArrow(send_anchors, ddl(anchor_rows)).groupBy("shard").applyInArrow(
        find_shared, ddl(state_rows))
    answers = blocks.cogroup(states.groupBy("block")).applyInArrow(send_segments, ddl(segment_rows)).groupBy(
        "shard").applyInArrow(find_runs, ddl(answer_rows))
    left = blocks.cogroup(answers.groupBy("block")).applyInArrow(remove, ddl(out_rows))
    own_key = F.when(F.col("id") != null_key, F.col("id")).cast(df.schema[key].dataType)
    return left.select(own_key.alias(key), "n_units", "n_removed", "n_spans", "kept")


def kept(units: Units, first: int, stays: np.ndarray) -> bytes:
    """What stays of one document."""
    if units.spans is None:
        return units.symbols[first:first + len(stays)][stays].tobytes()
    starts, ends = (one[first:first + len(stays)][stays] for one in units.spans)
    lengths = ends - starts + 1
    out = np.full(int(lengths.sum()), ord(" "), dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[np.cumsum(lengths) - 1] = False
    out[inside] = units.part.data[spread(starts, lengths - 1)]
    return out[:-1].tobytes()


def first_per_run(
    anchors: np.ndarray,
    texts: np.ndarray,
    ids: np.ndarray,
    runs: np.ndarray,
    symbols: np.ndarray,
    first_documents: FirstDocuments,
) -> np.ndarray:
    """The smallest document with each run of a shard's segments; ``texts`` are hashes of whole segments.

    Equal segments are merged first, keeping the smallest document. Only anchors that still have several
    segments need the index.
    """
    sizes = np.where(runs > 0, runs + RUN - 1, 0)
    ends = np.cumsum(sizes)
    order = np.lexsort((ids, texts, anchors))
    fresh = np.diff(texts[order], prepend=~texts[order[:1]]) != 0
    fresh |= np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0
    one = order[fresh]
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.cumsum(fresh) - 1
    bounds = np.cumsum(runs[one]) - runs[one]
    firsts = np.repeat(ids[one], runs[one])
    same, texts_of = np.unique(anchors[one], return_inverse=True, return_counts=True)[1:]
    several = np.flatnonzero(texts_of[same] > 1)
    if len(several):
        chosen = one[several]
        lengths = sizes[chosen] + 1
        text = np.zeros(int(lengths.sum()), dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        text[spread(begins, sizes[chosen])] = symbols[spread(ends[chosen] - sizes[chosen], sizes[chosen])].astype(
            np.int64) + 1
        places = spread(bounds[several], runs[chosen])
        firsts[places] = first_documents(text, spread(begins, runs[chosen]), firsts[places], RUN)
    return firsts[spread(bounds[back], runs)]


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one has."""
    left = drop_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), BYTES)
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has."""
    left = drop_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), WORDS)
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
