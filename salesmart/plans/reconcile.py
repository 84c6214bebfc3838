"""Reconciliation of row counts and exact profit totals across the layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.gates import MONEY_TOTAL
from salesmart.plans import reports


def _one(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast(MONEY_TOTAL).alias("v"))


def _rows(df: DataFrame) -> DataFrame:
    return _one(df, F.count(F.lit(1)))


def _sum(df: DataFrame, column: str) -> DataFrame:
    return _one(df, F.sum(column))


def layer_reconciliation(orders_raw: DataFrame, tables) -> DataFrame:
    """Nine checks from raw order lines to the four reports: check_name,
    left_value, right_value, passed. Every value is an exact decimal."""
    split_rows = _one(
        tables.clean.select(F.lit(1).alias("x")).unionByName(tables.quarantine.select(F.lit(1).alias("x"))),
        F.count(F.lit(1)),
    )
    checks = [
        ("raw_vs_split_rows", _rows(orders_raw), split_rows),
        ("clean_vs_enriched_rows", _rows(tables.clean), _rows(tables.enriched)),
        ("enriched_vs_aggregate_lines", _rows(tables.enriched), _sum(tables.aggregate, "order_line_count")),
        ("clean_vs_enriched_profit", _sum(tables.clean, "profit"), _sum(tables.enriched, "profit")),
        ("enriched_vs_aggregate_profit", _sum(tables.enriched, "profit"), _sum(tables.aggregate, "total_profit")),
    ]
    for name, build in reports.REPORTS.items():
        checks.append(
            (f"aggregate_vs_{name}", _sum(tables.aggregate, "total_profit"), _sum(build(tables.aggregate), "total_profit"))
        )
    parts = []
    for name, left, right in checks:
        l = left.select(F.lit(name).alias("check_name"), F.col("v").alias("left_value"))
        r = right.select(F.lit(name).alias("check_name"), F.col("v").alias("right_value"))
        parts.append(l.join(r, "check_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("left_value") == F.col("right_value"))
