"""Find benchmark questions in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import (
    BYTE_CODES, SPACE, Slice, mix, prefix_hash, slices, span_hash,
)

WINDOW_WORDS = 8
MIN_LITERALS = 4
MIN_COVERAGE = 0.5
FILTER_BITS = 1 << 27
BUCKET_BITS = 32_768

NUMBER, NAME, UNIT = (np.uint64(code) for code in (1, 2, 3))
#: Words that are read as a unit when they follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg gram grams kilogram kilograms t ton "
    "tons tonne tonnes oz ounce ounces lb lbs pound pounds ml cl l litre litres liter liters gallon gallons s sec "
    "second seconds min minute minutes h hour hours day days week weeks month months year years cent cents dollar "
    "dollars euro euros usd eur gbp percent degree degrees"
).split()

DIGIT = np.zeros(256, dtype=bool)
DIGIT[ord("0"):ord("9") + 1] = True
WORD = DIGIT.copy()
WORD[ord("a"):ord("z") + 1] = WORD[ord("A"):ord("Z") + 1] = WORD[0x80:] = True
CAPITAL = np.zeros(256, dtype=bool)
CAPITAL[ord("A"):ord("Z") + 1] = True
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[ord(c) for c in ".!?:\n"]] = True
#: What may stand between the words of one name.
NAME_GAP = SPACE.copy()
NAME_GAP[[ord("-"), ord("'")]] = True


def hash_word(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hash(prefix_hash(BYTE_CODES[data]), np.array([0]), np.array([len(data)]))[0]


UNIT_HASHES = np.sort(np.array([hash_word(unit) for unit in UNITS], dtype=np.uint64))


def casefold(part: Slice) -> Slice:
    """The same texts without upper and lower case, in any script. No word is joined or split by this."""
    data = part.data.tobytes()
    texts = [
        data[start:end].decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
        for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())
    ]
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    return Slice(part.first_row, np.frombuffer(b"".join(texts), np.uint8), offsets)


def word_spans(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word.

    Words are runs of letters and digits, with a point or comma between digits inside them.
    """
    data = part.data
    inside = WORD[data]
    digit = DIGIT[data]
    if len(data) > 2:
        point = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
        inside[1:-1] |= point & digit[:-2] & digit[2:]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def capitalised(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Which words begin with a capital inside a sentence, and which could go on with a name before them."""
    data = part.data
    starts, ends, bounds = word_spans(part)
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
    previous = np.concatenate([[0], ends[:-1]])
    opening = stops[starts] > stops[previous[:len(starts)]]
    opening[bounds[:-1][bounds[:-1] < len(starts)]] = True
    following = starts + 1 < len(data)
    second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else data
    latin = (data[starts] == 0xC3) & following & (second >= 0x80) & (second <= 0x9E)
    apart = np.concatenate([[0], np.cumsum(~NAME_GAP[data])])
    return (CAPITAL[data[starts]] | latin) & ~opening, apart[starts] == apart[previous[:len(starts)]]


def plain_words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word without case, whether it begins with a digit, and each document's first word."""
    folded = casefold(part)
    starts, ends, bounds = word_spans(folded)
    return span_hash(prefix_hash(BYTE_CODES[folded.data]), starts, ends), DIGIT[folded.data[starts]], bounds


def readings(part: Slice) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts read without and with names: (named, codes, own hashes, positions, each document's first code).

    A word that begins with a digit becomes the number placeholder, a unit after a number the unit
    placeholder; others are themselves, without case. With names, a run of capitalised words
    inside a sentence becomes one name placeholder; positions still count its words. The reading without them also finds copies in capitals or lower case.
    """
    own, number, bounds = plain_words(part)
    after = np.concatenate([[False], number])[:len(own)]
    after[bounds[:-1][bounds[:-1] < len(own)]] = False
    at = np.minimum(np.searchsorted(UNIT_HASHES, own), len(UNIT_HASHES) - 1)
    codes = own.copy()
    codes[after & (UNIT_HASHES[at] == own)] = UNIT
    codes[number] = NUMBER
    position = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    yield False, codes, own, position, bounds
    capital, goes_on = capitalised(part)
    name = capital & (codes > UNIT)
    heads = np.flatnonzero(~(name & goes_on & np.concatenate([[False], name])[:len(name)]))
    tails = np.append(heads[1:], len(codes))[:len(heads)]
    whole = np.where(tails - heads > 1, span_hash(prefix_hash(own), heads, tails), own[heads])
    yield True, np.where(name, NAME, codes)[heads], whole, position[heads], np.searchsorted(heads, bounds)


def in_filter(wanted: np.ndarray, template: np.ndarray) -> np.ndarray:
    bit = template % FILTER_BITS
    return (wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def template_windows(
    df: DataFrame, key: str, text: str, window: int = WINDOW_WORDS, bits: bytes | None = None
) -> DataFrame:
    """Windows of ``window`` words in both readings: (key, named, at, template, slots).

    ``slots`` holds a hash of the word behind each position of the window, 0 where it is literal. Windows
    with fewer than ``MIN_LITERALS`` literal words say too little and are left out, and so are those whose
    template is not in ``bits``, if given. A text with fewer words than ``window`` has no windows.
    """
    shared = df.sparkSession.sparkContext.broadcast(bits) if bits is not None else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(shared.value, np.uint8) if shared else None
        for batch in batches:
            for part in slices(batch.column(1)):
                for reading in readings(part):
                    yield windows_of(batch.column(0), part, wanted, *reading)

    def windows_of(keys, part, wanted, named, codes, own, position, bounds) -> pa.RecordBatch:
        at = np.arange(max(len(codes) - window + 1, 0))
        document = np.repeat(np.arange(len(part)), np.diff(bounds))[:len(at)]
        literal = np.concatenate([[0], np.cumsum(codes > UNIT)])
        keep = (at + window <= bounds[1:][document]) & (literal[at + window] - literal[at] >= MIN_LITERALS)
        at, document = at[keep], document[keep]
        template = span_hash(prefix_hash(mix(codes)), at, at + window).view(np.int64)
        if wanted is not None:
            found = in_filter(wanted, template)
            at, document, template = at[found], document[found], template[found]
        slots = np.where(codes <= UNIT, own, np.uint64(0)).view(np.int64)
        slots = slots[at[:, None] + np.arange(window)].ravel() if len(at) else slots[:0]
        return pa.RecordBatch.from_arrays(
            [
                keys.take(pa.array(part.first_row + document)),
                pa.array(np.full(len(at), named)),
                pa.array(position[at], pa.int64()),
                pa.array(template),
                pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * window, pa.array(slots)),
            ],
            names=["key", "named", "at", "template", "slots"],
        )

    key_type = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text)).mapInArrow(
        cut, f"key {key_type}, named boolean, at long, template long, slots array<long>")


def template_filter(windows: DataFrame) -> bytes:
    """One bit for each template modulo ``FILTER_BITS``: a fixed size, whatever the number of questions."""
    bit = F.pmod("template", F.lit(FILTER_BITS)) + 1
    rows = (
        windows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    )
    whole = bytearray(FILTER_BITS // 8)
    for bucket, bits in rows:
        start = (bucket - 1) * BUCKET_BITS // 8
        whole[start:start + len(bits)] = bits
    return bytes(whole)


def whole_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Hash of each text's full word sequence without case: (key, n_words, template); none without words."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                own, _, bounds = plain_words(part)
                rows = np.flatnonzero(np.diff(bounds))
                template = span_hash(prefix_hash(own), bounds[rows], bounds[rows + 1]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first_row + rows)), pa.array(np.diff(bounds)[rows], pa.int64()),
                     pa.array(template)], names=["key", "n_words", "template"])

    key_type = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text)).mapInArrow(whole, f"key {key_type}, n_words long, template long")


def find_whole_texts(df: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """(key, item) where a text holds all words of an item of ``wanted`` (item, n_words, template) in a row."""
    lengths = [row.n_words for row in wanted.select("n_words").distinct().collect()]
    key_type = df.schema[key].dataType.simpleString()
    if not lengths:
        return df.sparkSession.createDataFrame([], f"key {key_type}, item {wanted.schema['item'].dataType.simpleString()}")
    shared = df.sparkSession.sparkContext.broadcast(template_filter(wanted))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for part in slices(batch.column(1)):
                own, _, bounds = plain_words(part)
                prefix = prefix_hash(own)
                document = np.repeat(np.arange(len(part)), np.diff(bounds))
                for length in lengths:
                    at = np.flatnonzero(np.arange(len(own)) + length <= bounds[1:][document])
                    template = span_hash(prefix, at, at + length).view(np.int64)
                    found = in_filter(bits, template)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(part.first_row + document[at[found]])), pa.array(template[found])],
                        names=["key", "template"])

    found = df.select(F.col(key), F.col(text)).filter(F.col(key).isNotNull()).mapInArrow(runs, f"key {key_type}, template long")
    return found.distinct().join(wanted, "template").select("key", "item").distinct()


def best_match(matches: list[dict], sizes: dict[bool, int]) -> tuple[float, int]:
    """Highest share of an item's windows that belong together in a document, and the values changed there.

    ``sizes`` counts the item's windows in each reading. Windows at one distance belong together if their slots
    are consistent. Words put in or left out shift what follows, so windows at other distances are added, the
    fullest distance first, as far as the item is long and as long as all slots stay consistent.
    """
    places: dict[int, tuple[set, dict]] = {}
    mixed = set()
    for match in matches:
        windows, values = places.setdefault(match["distance"], (set(), {}))
        windows.add((match["named"], match["item_at"]))
        for pair in match["slots"]:
            if values.setdefault(pair["item_slots"], pair["slots"]) != pair["slots"]:
                mixed.add(match["distance"])
    distances = sorted(set(places) - mixed)
    reach = max(sizes.values())
    best = (0.0, 0)
    for start in distances:
        near = distances[bisect_left(distances, start - reach):bisect_right(distances, start + reach)]
        windows, values = set(), {}
        for distance in sorted(near, key=lambda one: (one != start, -len(places[one][0]), abs(one - start))):
            more, others = places[distance]
            if not more <= windows and all(values.get(slot, value) == value for slot, value in others.items()):
                windows |= more
                values |= others
        coverage = max(sum(kind == named for kind, _ in windows) / size for named, size in sizes.items() if size)
        best = max(best, (coverage, -sum(slot != value for slot, value in values.items())))
    return best[0], -best[1]


def find_benchmark_items(
    df: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Documents that hold a benchmark item: (``key``, ``item``, coverage, changed_slots).

    Texts become templates, with typed placeholders for numbers, names and units. They are also read without
    case and with names as plain words; an item counts if either reading finds it. Windows of template words
    are joined by hash. Windows at one distance between document and item, or at nearby ones, belong together;
    they count only if their slots are consistent, so that each value in the item stands for one value in the
    document. ``coverage`` is the share of the item's windows found so; ``changed_slots`` counts values that differ.

    Items without windows, being short or mostly values, are found only where all their words stand in a row,
    values included.

    One row per document key and item with at least ``min_coverage``. Repeated rows and equal keys count as
    one document. Texts and items that are null or without words match nothing, nor do null keys.
    """
    items = template_windows(benchmark, item, item_text, window).select(
        F.col("key").alias("item"), "named", F.col("at").alias("item_at"), "template", F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item").agg(
        F.countDistinct(F.when(~F.col("named"), F.col("item_at"))).alias("plain"),
        F.countDistinct(F.when(F.col("named"), F.col("item_at"))).alias("with_names"))
    found = template_windows(df, key, text, window, template_filter(items))
    pairs = found.filter("key is not null").join(items, ["named", "template"]).select(
        "key", "item", "named", (F.col("at") - F.col("item_at")).alias("distance"), "item_at",
        F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0).alias("slots"),
    )
    together = pairs.groupBy("key", "item").agg(
        F.collect_set(F.struct("named", "distance", "item_at", "slots")).alias("matches"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [
                best_match(matches.as_py(), {False: plain.as_py(), True: with_names.as_py()})
                for matches, plain, with_names in zip(*batch.columns[2:])
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([one[0] for one in best], pa.float64()),
                 pa.array([one[1] for one in best], pa.int64())], names=[key, item, "coverage", "changed_slots"])

    types = [df.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    whole = whole_texts(benchmark, item, item_text).withColumnRenamed("key", "item").join(sizes, "item", "left_anti")
    exact = find_whole_texts(df, key, text, whole.filter("item is not null")).select(
        F.col("key").alias(key), F.col("item").alias(item), F.lit(1.0).alias("coverage"), F.lit(0).cast("long").alias("changed_slots"))
    return (
        together.join(sizes, "item").select("key", "item", "matches", "plain", "with_names")
        .mapInArrow(judge, f"`{key}` {types[0]}, `{item}` {types[1]}, coverage double, changed_slots long")
        .filter(F.col("coverage") >= min_coverage).union(exact)
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_benchmark_items(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
