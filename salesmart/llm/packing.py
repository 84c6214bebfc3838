"""Pack tokenized documents into training sequences of one fixed length, with little padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tokens import Encoder, read_vocabulary

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_BYTES = 12 << 20


class Bins:
    """Open bins in a tournament tree: every node holds the largest free space below it."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; returns the bin and the space that was free there."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        before = free[node]
        free[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; larger pieces are placed first, equal ones in their given order."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    full = int(np.count_nonzero(sizes == capacity))
    bins[order[:full]] = np.arange(full)
    tree = Bins(len(sizes) - full, capacity)
    for i in order[full:].tolist():
        found, before = tree.place(int(sizes[i]))
        bins[i], offsets[i] = full + found, capacity - before
    return bins, offsets


def pack(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    group_bytes: int = GROUP_BYTES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pieces of token sequences, one row each.

    A document is its token ids, then ``end_id``. It is cut after every ``sequence_tokens`` ids; the last,
    shorter pieces go into sequences by first-fit decreasing. Documents are dealt at random into groups
    of about ``group_bytes`` of text that are packed independently, so memory follows the group size, or
    the longest text.

    Returns ``key``, ``start`` (ids before the piece in its document), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or empty text
    is only its end id. Repeated rows are packed each on its own; null keys are kept; no rows give none.
    Other columns are left out.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = -(-total // group_bytes) or 1
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    key_type = df.schema[key].dataType.simpleString()

    def pack_group(table: pa.Table) -> pa.Table:
        encoder = Encoder(vocabulary.value)
        documents, starts, pieces, totals = [], [], [], []
        for row, text in enumerate(table.column("text")):
            ids = np.array([*encoder.encode(text.as_py()), end_id], dtype="<u4")
            for at in range(0, len(ids), sequence_tokens):
                documents.append(row)
                starts.append(at)
                pieces.append(ids[at:at + sequence_tokens].tobytes())
                totals.append(len(ids))
        lengths = np.array([len(piece) // 4 for piece in pieces], dtype=np.int64)
        bins, offsets = first_fit_decreasing(lengths, sequence_tokens)
        group = table.column("group")[0].as_py()
        return pa.table({
            key: table.column("key").take(pa.array(documents, pa.int64())),
            "start": pa.array(starts, pa.int64()),
            "length": lengths,
            "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": pa.array(totals, pa.int64()),
            "sequence_id": (group << 32) + bins,
            "offset": offsets,
        })

    dealt = rows.withColumn("group", F.pmod(F.xxhash64("key", "text", F.lit("packing")), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(
        pack_group,
        f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum for each piece's ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
