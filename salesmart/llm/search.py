"""Exact search for the vectors with the highest inner products, by the threshold algorithm over sorted lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
FIRST_DEPTH = 32
#: Components beyond this size could carry an inner product out of 64 bits.
LARGEST = 1 << 24


class SortedLists:
    """One list for each dimension, which holds the vectors by that component, read from either end."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        rising = np.argsort(np.ascontiguousarray(self.vectors.T), axis=1, kind="stable")
        self.lists = np.stack([rising, rising[:, ::-1]])
        self.values = np.take_along_axis(self.vectors.T[None], self.lists, axis=2)

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest (scores, ids), ties to smaller ids, without rows of ``own_id``.

        All lists are read down together, each from the end that is best for the query. A vector met for the
        first time is scored in full. One not met yet scores at most what the last values read would give
        together; once that is below the ``k``-th score, or none is left, the result is final.
        """
        used = np.flatnonzero(query)
        side, weights = (query[used] > 0).astype(np.int64), query[used]
        count = len(self.ids)
        met = self.ids == own_id
        scores, rows = np.zeros(0, self.vectors.dtype), np.zeros(0, np.int64)
        at, depth = 0, FIRST_DEPTH
        while at < count:
            end = min(at + depth, count)
            seen = np.zeros(count, dtype=bool)
            seen[self.lists[side, used, at:end] if len(used) else slice(None)] = True
            new = np.flatnonzero(seen & ~met)
            met |= seen
            products = self.vectors[new] @ query if 4 * len(new) < count else (self.vectors @ query)[new]
            scores = np.concatenate([scores, products])
            rows = np.concatenate([rows, new])
            top = np.lexsort((rows, -scores))[:k] if len(rows) <= 4 * k else self._top(scores, rows, k)
            scores, rows = scores[top], rows[top]
            bound = weights @ self.values[side, used, end - 1]
            if len(rows) == k and bound < scores[-1] or met.all():
                break
            at, depth = end, 2 * depth
        return scores, self.ids[rows]

    @staticmethod
    def _top(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        high = np.flatnonzero(scores >= least)
        return high[np.lexsort((rows[high], -scores[high]))[:k]]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector with a null, non-finite or far too large one."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.when(finite, scaled)


def top_inner_products(
    df: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, ``key``, score): for each row where ``is_query`` holds, its ``k`` best other rows.

    Components are compared as ``floor(scale * x)``, so scores are exact whole numbers; equal ones rank by the
    smaller key. NaN counts as non-finite. No part is taken by a null key, by a null or empty vector, or by
    one with a component that is null, not finite, or 2^24 and more after scaling. Vectors are compared with
    others of their length only. Rows that repeat a key are searched and found each on their own, never by
    their own key, and share one ranking. Other columns are left out.

    Vectors are dealt into shards of about ``SHARD_VECTORS`` and queries into blocks of about
    ``BLOCK_QUERIES``. Every shard meets every block, so a task holds one of each, whatever the input.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null and size(vector) > 0")
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = -(-counts["all"] // SHARD_VECTORS) or 1, -(-counts["asking"] // BLOCK_QUERIES) or 1
    dealt = F.xxhash64("id", "vector")
    length = F.size("vector").alias("length")
    searched = rows.select(
        length, F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "id", "vector")
    asking = rows.filter("asks").select(
        length, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), "id", "vector")

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(shard):
            (own, asked), (ids, vectors) = matrix(queries), matrix(shard)
            if asked.shape[1] * int(np.abs(asked).max()) * int(np.abs(vectors).max()) < 1 << 53:
                asked, vectors = asked.astype(np.float64), vectors.astype(np.float64)  # exact here, and faster
            lists = SortedLists(ids, vectors)
            found = [lists.best(query, own_id, k) for own_id, query in zip(own, asked)]
            out = [np.repeat(own, [len(ids) for _, ids in found]), np.concatenate([ids for _, ids in found]),
                   np.concatenate([scores for scores, _ in found]).astype(np.int64)]
        return pa.table(dict(zip(("query_id", "id", "score"), out)))

    group = ["length", "shard", "block"]
    found = asking.groupBy(*group).cogroup(searched.groupBy(*group)).applyInArrow(
        search, "query_id long, id long, score long")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and, row by row, vectors."""
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), vectors.reshape(len(table), -1)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
