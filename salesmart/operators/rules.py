"""Ordered validation rules, repeated-key marking and the quarantine split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import Stager


@dataclass(frozen=True)
class Rule:
    """A named predicate; it fires when ``predicate`` is true."""

    code: str
    predicate: Column


def reason_column(rules: Sequence[Rule], separator: str = "|") -> Column:
    """Codes of the firing rules, in rule order, joined by ``separator``.

    ``concat_ws`` skips the NULLs of rules that did not fire, so a row that
    passes every rule gets ''.
    """
    return F.concat_ws(separator, *[F.when(r.predicate, F.lit(r.code)) for r in rules])


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    reason: str = "dq_error_reason",
    valid: str = "is_valid",
) -> DataFrame:
    """Add the reason string and the validity flag (reason is '')."""
    return df.withColumn(reason, reason_column(rules)).withColumn(valid, F.col(reason) == F.lit(""))


def repeated_keys(df: DataFrame, key: str, occurrences: str = "occurrences") -> DataFrame:
    """Non-NULL key values carried by more than one row, with their counts.

    Only the key column is read and aggregated, with a map-side partial
    count, so a hot key never reaches the reducers as raw rows.
    """
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(occurrences))
        .where(F.col(occurrences) > 1)
    )


def mark_repeated_keys(df: DataFrame, key: str, flag: str, stager: Stager | None = None) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL ``key`` occurs more than once.

    The repeated keys are aggregated separately and joined back, instead of
    a count window that would shuffle every column. Spark sizes that join by
    all distinct keys unless the repeated ones are stored first: with
    ``stager`` they are, and the planner broadcasts them by their real size
    and leaves the rows where they are. Above the broadcast threshold the
    join shuffles; rows with a NULL key, which match nothing, are then spread
    by their other columns instead of meeting in one partition.
    """
    cols = df.columns
    marks = repeated_keys(df, key).select(key)
    if stager:
        marks = stager.stage(marks, f"repeated_{key}")
    marks = marks.select(key, F.lit(0).cast("bigint").alias("_spread"), F.lit(True).alias(flag))
    others = F.xxhash64(*[c for c in cols if c != key])
    spread = df.withColumn("_spread", F.when(F.col(key).isNull(), others).otherwise(F.lit(0)))
    joined = spread.join(marks, on=[key, "_spread"], how="left")
    return joined.select(*cols, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def split_by_validity(
    df: DataFrame,
    valid: str = "is_valid",
    reason: str = "dq_error_reason",
    rejected_at: Column | None = None,
    rejected_column: str = "rejected_timestamp",
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split: passing rows without the reason and flag,
    failing rows with the reason and, optionally, a rejection timestamp."""
    passed = df.where(F.col(valid)).drop(reason, valid)
    failed = df.where(~F.col(valid)).drop(valid)
    if rejected_at is not None:
        failed = failed.withColumn(rejected_column, rejected_at)
    return passed, failed
