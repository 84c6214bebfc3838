"""Validation gates.

Each gate is a lazy DataFrame of metrics with ``passed`` and ``message``
columns, so it can be inspected, stored or joined like any other result.
``enforce`` runs the gates in one job and raises ``ValueError`` with the
first failing message. Gate frames never hold fact rows: each is a global
aggregate of one row per checked table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_TOTAL = T.DecimalType(28, 2)


class GateError(ValueError):
    """A gate failed; the message names the check and the values."""


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Required names absent from ``columns``, exact match, sorted by code point."""
    present = set(columns)
    return sorted({c for c in required if c not in present})


def required_columns_message(missing: Sequence[str]) -> str:
    return "Missing required columns: " + ", ".join(missing)


def check_required_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise when ``df`` lacks any required column. Reads no data."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise GateError(required_columns_message(missing))


def required_columns_gate(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: table_name, missing_columns, passed, message."""
    rows = []
    for name, (df, required) in tables.items():
        missing = missing_columns(df.columns, required)
        text = ", ".join(missing)
        rows.append((name, text, not missing, required_columns_message(missing) if missing else None))
    schema = "table_name string, missing_columns string, passed boolean, message string"
    return spark.createDataFrame(rows, schema)


def composite_key_gate(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows with NULL in any part of the key, and combinations without NULL
    that occur more than once, as one metrics row.

    Key counts are a partial-then-final aggregate on the key columns alone;
    the second aggregate reduces them to one row. Parts are compared one by one.
    """
    names = ", ".join(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    has_null = reduce(or_, [F.col(k).isNull() for k in keys])
    nulls = F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0)).cast("bigint")
    dups = F.count(F.when(~has_null & (F.col("_n") > 1), F.lit(1))).cast("bigint")
    metrics = counts.agg(nulls.alias("null_keys"), dups.alias("duplicate_keys"))
    return metrics.select(
        F.lit(table_name).alias("table_name"),
        F.lit(names).alias("key_columns"),
        "null_keys",
        "duplicate_keys",
        ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("passed"),
        F.when(F.col("null_keys") > 0, F.lit(f"Null value found in key: {names}"))
        .when(F.col("duplicate_keys") > 0, F.lit(f"Duplicate value found for key: {names}"))
        .alias("message"),
    )


def unique_key_gate(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``composite_key_gate`` for a key of one column."""
    return composite_key_gate(df, [key], table_name).withColumnRenamed("key_columns", "key_column")


def _paired_totals(left: DataFrame, right: DataFrame, left_value: Column, right_value: Column) -> DataFrame:
    """Aggregate two inputs in one job without a join: tag, union, pivot."""
    tagged = left.select(F.lit(0).alias("_side"), left_value.alias("_v")).unionByName(
        right.select(F.lit(1).alias("_side"), right_value.alias("_v"))
    )
    return tagged


def row_count_gate(source: DataFrame, target: DataFrame, target_rows: str | None = None) -> DataFrame:
    """Row counts of ``source`` and ``target``, which must be equal.

    Where ``target`` holds sums over rows, ``target_rows`` names the column that counts them.
    """
    tagged = _paired_totals(source, target, F.lit(1), F.col(target_rows) if target_rows else F.lit(1))

    def side_rows(i: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_side") == i, F.col("_v"))), F.lit(0)).cast("bigint")

    m = tagged.agg(side_rows(0).alias("source_rows"), side_rows(1).alias("target_rows"))
    return m.select(
        "source_rows",
        "target_rows",
        (F.col("source_rows") == F.col("target_rows")).alias("passed"),
        F.when(
            F.col("source_rows") != F.col("target_rows"),
            F.format_string("Row-count reconciliation failed: source=%d, target=%d", "source_rows", "target_rows"),
        ).alias("message"),
    )


def total_gate(
    detail: DataFrame,
    aggregate: DataFrame,
    detail_column: str = "profit",
    aggregate_column: str = "total_profit",
) -> DataFrame:
    """Exact decimal totals of two tables; an empty or all-NULL sum is 0.00."""
    tagged = _paired_totals(
        detail, aggregate, F.col(detail_column).cast(MONEY_TOTAL), F.col(aggregate_column).cast(MONEY_TOTAL)
    )

    def side_sum(i: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_side") == i, F.col("_v"))), F.lit(0)).cast(MONEY_TOTAL)

    return compared_totals(tagged.agg(side_sum(0).alias("detail_total"), side_sum(1).alias("aggregate_total")))


def compared_totals(totals: DataFrame) -> DataFrame:
    """The gate over one row with ``detail_total`` and ``aggregate_total``."""
    return totals.select(
        "detail_total",
        "aggregate_total",
        (F.col("detail_total") == F.col("aggregate_total")).alias("passed"),
        F.when(
            F.col("detail_total") != F.col("aggregate_total"),
            F.concat(
                F.lit("Profit reconciliation failed: detail="),
                F.col("detail_total").cast("string"),
                F.lit(", aggregate="),
                F.col("aggregate_total").cast("string"),
            ),
        ).alias("message"),
    )


def enforce(gate: DataFrame) -> None:
    """Run a gate frame and raise the first failing message.

    The frame has one row per checked table, so collecting it is cheap.
    """
    for row in gate.select("passed", "message").collect():
        if not row["passed"]:
            raise GateError(row["message"])
