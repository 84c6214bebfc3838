"""Remove lines that many documents repeat, such as menus, notices and licence headers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager

MIN_DOCUMENTS = 10
FILTER_BITS = 1 << 27
PROBES = 3
CHUNK_BYTES = 1 << 16

UPPER = {ord("A") + i: ord("a") + i for i in range(26)}
EDGE_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> str:
    """What makes two lines the same: the line without outer white space, A-Z in lower case."""
    return line.strip(EDGE_SPACE).translate(UPPER)


def document_keys(text: bytes) -> set[bytes]:
    """The distinct non-empty keys of a text's lines; on bytes, ``lower`` changes A-Z only."""
    keys = {line.strip() for line in text.lower().split(b"\n")}
    keys.discard(b"")
    return keys


def probes(keys: list[bytes], bits: int) -> np.ndarray:
    """Bit positions of each key, one row per probe."""
    first = np.fromiter((xxhash.xxh3_64_intdigest(key) for key in keys), dtype=np.uint64, count=len(keys))
    step = (first >> np.uint64(32)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)]).astype(np.int64)


def contains(bloom: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((bloom[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1).all(axis=0)


def insert(bloom: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bloom, positions.ravel() >> 3, np.uint8(1) << (positions.ravel() & 7).astype(np.uint8))


def merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    """Add two filters to others, in place; what both have seen once is now seen twice."""
    twice |= more_twice | (once & more_once)
    once |= more_once


def repeated_line_filter(df: DataFrame, text: str, bits: int) -> bytes:
    """Bloom filter of the keys seen in two documents or more, over all rows.

    Each task fills a filter of keys seen once and one of keys seen again. They are merged chunk by chunk:
    a bit set in two once-filters goes to the twice-filter. No repeated key is missed; a key that merely
    looks repeated costs a later shuffle of its lines, nothing else. The filters' size is fixed, whatever
    the input, so the result may pass through the driver.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for value in batch.column(0):
                keys = list(document_keys(value.as_py()))
                if keys:
                    positions = probes(keys, bits)
                    insert(twice, positions[:, contains(once, positions)])
                    insert(once, positions)
        yield from chunks({i: (once[a:a + CHUNK_BYTES], twice[a:a + CHUNK_BYTES])
                           for i, a in enumerate(range(0, bits // 8, CHUNK_BYTES))})

    def chunks(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for i, (once, twice) in parts.items():
            if once.any():
                yield pa.RecordBatch.from_pydict(
                    {"chunk": pa.array([i], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, *pair in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                more = [np.frombuffer(data.as_buffer(), np.uint8) for data in pair]
                if i in parts:
                    merge(*parts[i], *more)
                else:
                    parts[i] = tuple(data.copy() for data in more)
        yield from chunks(parts)

    schema = "chunk int, once binary, twice binary"
    filled = df.select(F.coalesce(F.col(text), F.lit("")).cast("binary")).mapInArrow(fill, schema)
    merged = filled.repartition("chunk").mapInArrow(merge_chunks, schema).select("chunk", "twice").collect()
    whole = np.zeros(bits // 8, np.uint8)
    for i, data in merged:
        whole[i * CHUNK_BYTES:i * CHUNK_BYTES + len(data)] = np.frombuffer(data, np.uint8)
    return whole.tobytes()


def drop_repeated_lines(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Drop the lines whose key is found in at least ``min_documents`` documents.

    Every row counts as a document, repeated rows too. Lines without a key stay. With ``keep_first`` the
    line stays once, in the row with the smallest ``key`` (in each row that has this very key).

    Returns all columns, with the kept lines joined again in ``text``, and ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced. A null text stays null and counts one line.
    Only lines in the filter of repeated keys are shuffled, to be counted by their exact key.
    """
    spark = df.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_line_filter(df, text, filter_bits))
    row = F.xxhash64(F.col(key), F.col(text))
    order_type = df.schema[key].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            rows, lines = [], []
            for i, value in enumerate(batch.column(2)):
                keys = list(document_keys(value.as_py()))
                if keys:
                    found = np.flatnonzero(contains(bloom, probes(keys, filter_bits))).tolist()
                    rows += [i] * len(found)
                    lines += [keys[j].decode() for j in found]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns[:2], pa.array(lines, pa.string())],
                                             names=["__row", "__key", "line"])

    rows = df.select(row.alias("__row"), F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    lines = Stager(spark, "lines").stage(
        rows.mapInArrow(suspects, f"__row long, __key {order_type}, line string"), "suspects")
    confirmed = (
        lines.groupBy("line").agg(F.count("*").alias("documents"), F.min("__key").alias("first"))
        .filter(F.col("documents") >= min_documents)
    )
    keeps = F.col("__key").eqNullSafe(F.col("first")) if keep_first else F.lit(False)
    drops = (
        lines.join(confirmed, "line")
        .groupBy("__row").agg(F.collect_set(F.struct("line", keeps.alias("keeps"))).alias("__drops"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, drops: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        out = []
        for value, dropped, kept in zip(texts, drops, keeps):
            if dropped is None or value is None:
                out.append((value, value.count("\n") + 1 if value else 1, 0))
                continue
            once = {line for line, keep in zip(dropped, kept) if keep}
            never = set(dropped) - once
            before, after = value.split("\n"), []
            for line in before:
                same = line_key(line)
                if same not in never:
                    after.append(line)
                    if same in once:
                        never.add(same)
            out.append(("\n".join(after), len(before), len(before) - len(after)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = df.withColumn("__row", row).join(drops, "__row", "left")
    new = rewrite(F.col(text), F.col("__drops.line"), F.col("__drops.keeps"))
    kept = [name for name in df.columns if name not in ("n_lines", "n_dropped")]
    return joined.withColumn("__new", new).select(
        *(F.col("__new.text").alias(text) if name == text else F.col(name) for name in kept),
        "__new.n_lines", "__new.n_dropped",
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that is left."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
