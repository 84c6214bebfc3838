"""Place rows on shards through a lookup table that the shards fill by turns."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
SHARDS = 256


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot.

    A shard's name gives it an order of preference over all slots: an offset and a step modulo the prime
    number of slots. The shards take turns, each claiming its first slot still free, so their shares differ
    by one slot at most. When a shard leaves, few slots of the others change hands.
    """
    if not is_prime(slots) or not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("slots must be prime, and the shards distinct and no more than the slots")
    draws = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(draw[:8], "little") % slots for draw in draws]
    steps = [int.from_bytes(draw[8:], "little") % (slots - 1) + 1 for draw in draws]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            slot = at[shard]
            while owner[slot] >= 0:
                slot = (slot + steps[shard]) % slots
            owner[slot] = shard
            at[shard] = slot
            free -= 1
    return np.array(owner)


def assign_shards(df: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add the column ``shard``: the owner of the slot that the row's key hashes to.

    Equal keys meet in one shard, null keys too. The table is broadcast; it has ``slots`` rows whatever
    the data, so placement needs no shuffle. A column named ``shard`` is replaced; no rows give none.
    """
    owner = lookup_table(shards, slots)
    table = df.sparkSession.createDataFrame(
        pd.DataFrame({"__slot": np.arange(slots), "shard": np.array(shards, dtype=object)[owner]})
    )
    keyed = df.drop("shard").withColumn("__slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)))
    return keyed.join(F.broadcast(table), "__slot").drop("__slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write one folder per shard; adaptive execution splits a large shard over several files."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document, for 256 shards."""
    names = [f"shard-{i:05d}" for i in range(SHARDS)]
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id"), "doc_id", names)
