"""Best-record choice and per-key consolidation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_record(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    count_column: str | None = None,
) -> DataFrame:
    """Keep one whole row per ``key``: the smallest by ``order``, then by the
    remaining columns in their order, so ties resolve deterministically.

    ``order`` holds ascending sort expressions (negate a score to prefer
    high values); NULL sorts before any value. This is one hash aggregate of
    ``min(struct(...))``: it combines map-side before its single shuffle, so
    a key that holds a third of all rows costs one partial row per task. All
    NULL keys form one group. With ``count_column`` the group's row count is
    added in the same pass; if ``df`` has that column, its counts are summed.
    """
    payload = [c for c in df.columns if c not in (key, count_column)]
    sort_keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_keys, *[F.col(c) for c in payload])).alias("_best")
    aggs = [best]
    if count_column:
        counted = F.sum(count_column) if count_column in df.columns else F.count(F.lit(1))
        aggs.append(counted.alias(count_column))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_best.{c}").alias(c) for c in payload]
    if count_column:
        cols.append(F.col(count_column))
    return out.select(*cols)


def key_counts(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Rows per key value, NULL keys forming one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_column))
