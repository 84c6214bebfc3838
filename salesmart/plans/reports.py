"""Profit reports over the stored profit aggregate, and line-level summaries.

The four profit reports read only the aggregate, never the order lines;
each returns its grouping columns and ``total_profit`` rounded to cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import round_half_up
from salesmart.operators.gates import MONEY_TOTAL

MONEY = T.DecimalType(18, 2)


def _report(agg: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    totals = agg.groupBy(*keys).agg(round_half_up(F.sum("total_profit"), 2).alias("total_profit"))
    return totals.orderBy(*order)


def profit_by_year(agg: DataFrame) -> DataFrame:
    return _report(agg, ["order_year"], [F.col("order_year").asc()])


def profit_by_year_category(agg: DataFrame) -> DataFrame:
    return _report(
        agg, ["order_year", "product_category"], [F.col("order_year").asc(), F.col("product_category").asc()]
    )


def profit_by_customer(agg: DataFrame) -> DataFrame:
    """Most profitable first; equal totals fall back to customer_id, then name."""
    return _report(
        agg,
        ["customer_id", "customer_name"],
        [F.col("total_profit").desc(), F.col("customer_id").asc(), F.col("customer_name").asc()],
    )


def profit_by_customer_year(agg: DataFrame) -> DataFrame:
    return _report(
        agg,
        ["customer_id", "customer_name", "order_year"],
        [F.col("customer_id").asc(), F.col("order_year").asc(), F.col("customer_name").asc()],
    )


REPORTS = {
    "profit_by_year": profit_by_year,
    "profit_by_year_category": profit_by_year_category,
    "profit_by_customer": profit_by_customer,
    "profit_by_customer_year": profit_by_customer_year,
}
REPORT_COLUMNS = ("order_year", "product_category", "customer_id", "customer_name")


def tagged_reports(agg: DataFrame) -> DataFrame:
    """The four reports as one relation, each row tagged with its report."""
    parts = []
    for name, build in REPORTS.items():
        rep = build(agg)
        cols = [F.lit(name).alias("report")]
        for c in REPORT_COLUMNS:
            dtype = "int" if c == "order_year" else "string"
            cols.append((F.col(c) if c in rep.columns else F.lit(None)).cast(dtype).alias(c))
        cols.append(F.col("total_profit"))
        parts.append(rep.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_customers_by_year(agg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customers of each order year.

    The filter on ``row_number`` lets Catalyst insert a partial per-task
    group limit before the shuffle, so only ``k`` rows per year and task
    travel to the window.
    """
    totals = agg.groupBy("customer_id", "customer_name", "order_year").agg(
        round_half_up(F.sum("total_profit"), 2).alias("total_profit")
    )
    w = Window.partitionBy("order_year").orderBy(
        F.col("total_profit").desc(), F.col("customer_id").asc(), F.col("customer_name").asc()
    )
    ranked = totals.withColumn("profit_rank", F.row_number().over(w)).where(F.col("profit_rank") <= k)
    return ranked.select(
        "order_year", F.col("profit_rank").cast("int"), "customer_id", "customer_name", "total_profit"
    )


def profit_by_year_from_orders(clean: DataFrame) -> DataFrame:
    return clean.groupBy("order_year").agg(
        F.sum("profit").cast(MONEY).alias("total_profit"), F.count(F.lit(1)).alias("line_count")
    )


def loss_lines_by_year_category(enriched: DataFrame) -> DataFrame:
    loss = F.col("profit") < 0
    return (
        enriched.groupBy("order_year", "product_category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(loss, 1)).cast("bigint").alias("loss_lines"),
            F.coalesce(F.sum(F.when(loss, F.col("profit"))), F.lit(0)).cast(MONEY_TOTAL).alias("loss_total"),
        )
        .withColumn("loss_share", (F.col("loss_lines") / F.col("line_count")).cast("double"))
    )


def lookup_status_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("customer_lookup_status", "product_lookup_status").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("profit").cast(MONEY_TOTAL).alias("profit_total")
    )


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("dq_error_reason").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("profit").cast(MONEY_TOTAL).alias("profit_total")
    )


def quarantine_code_counts(checked: DataFrame) -> DataFrame:
    """Lines per rule code, and lines rejected by that code alone.

    Reasons are first counted per distinct reason string (map-side combined),
    then split into codes, so the explode touches one row per reason, not
    per line.
    """
    per_reason = (
        checked.where(F.col("dq_error_reason") != "")
        .groupBy("dq_error_reason")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    codes = per_reason.select(
        F.explode(F.split("dq_error_reason", r"\|")).alias("code"),
        "_n",
        (F.size(F.split("dq_error_reason", r"\|")) == 1).alias("_sole"),
    )
    return codes.groupBy("code").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("_sole"), F.col("_n"))), F.lit(0)).cast("bigint").alias("sole_lines"),
    )


FLAG_COLUMNS = ("customer_name_quality_flag", "email_quality_flag", "phone_quality_flag")


def customer_flag_counts(customers: DataFrame) -> DataFrame:
    long = customers.select(*FLAG_COLUMNS).unpivot(
        ids=[], values=list(FLAG_COLUMNS), variableColumnName="flag_name", valueColumnName="flag_value"
    )
    return long.groupBy("flag_name", "flag_value").agg(F.count(F.lit(1)).alias("customer_count"))


def product_conflict_list(products: DataFrame) -> DataFrame:
    flags = {
        "product_name": "product_name_conflict_flag",
        "category": "category_conflict_flag",
        "sub_category": "sub_category_conflict_flag",
    }
    conflicts = F.concat_ws("|", *[F.when(F.col(f), F.lit(n)) for n, f in flags.items()])
    any_flag = F.col(flags["product_name"]) | F.col(flags["category"]) | F.col(flags["sub_category"])
    return products.where(any_flag).select(
        "product_id",
        "canonical_product_name",
        "source_record_count",
        "product_name_count",
        "category_count",
        "sub_category_count",
        conflicts.alias("conflicts"),
    )


def unmatched_keys(clean: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keys of valid lines that the dimension lacks, with their lines and profit.

    Lines are aggregated per key first (map-side combined), so the anti join
    sees one row per distinct key however skewed the lines are.
    """
    per_key = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("profit").cast(MONEY).alias("profit_total")
    )
    return per_key.join(dim.select(key), on=key, how="left_anti")
