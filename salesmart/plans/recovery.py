"""Recover rejected sales: order lines delivered more than once, and lines whose order supplies what they lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.operators import gates
from salesmart.plans import jobs, model
from salesmart.sources.tables import SourceFolder, qualified

REPEATED = "DUPLICATE_ROW_ID"
#: Columns that all lines of an order share, with the rule that each breaks when missing or unreadable.
REPAIRABLE = {
    "order_date": "INVALID_ORDER_DATE",
    "ship_date": "INVALID_SHIP_DATE",
    "ship_mode": "MISSING_SHIP_MODE",
    "customer_id": "MISSING_CUSTOMER_ID",
}


def recovered_lines(rejected: DataFrame) -> DataFrame:
    """One row per ``row_id`` whose rows agree in every column and break no other rule, with its ``copies``.

    Equal rows are counted before the keys are, so a line delivered very often costs one row per task.
    """
    values = [c for c in model.ORDER_COLUMNS if c != "row_id"]
    versions = (
        rejected.where(F.col("dq_error_reason").contains(REPEATED) & F.col("row_id").isNotNull())
        .groupBy(*model.ORDER_COLUMNS, "dq_error_reason").agg(F.count(F.lit(1)).alias("copies"))
    )
    keys = versions.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("versions"), F.any_value(F.struct(*values, "dq_error_reason", "copies")).alias("line"))
    agreed = keys.where((F.col("versions") == 1) & (F.col("line.dq_error_reason") == REPEATED))
    return agreed.select("row_id", *[F.col(f"line.{c}") for c in values], "line.copies")


def accept_lines(
    spark: SparkSession, namespace: str, stages: Stager, lines: DataFrame, quarantine: DataFrame
) -> None:
    """Add ``lines`` to the clean lines, leaving ``quarantine`` rejected.

    The enriched lines and the profit aggregate take the lines in. All four tables are built and
    checked before the first is replaced: no line is lost, and the profit totals agree.
    """
    old = {name: spark.table(qualified(namespace, name)) for name in jobs.SALES_TABLES}
    enriched = stages.stage(
        model.enriched_orders(lines, old["customers_enriched"], old["products_enriched"]), "enriched")
    totals = old["profit_aggregate"].unionByName(model.profit_aggregate(enriched))
    new = {
        "orders_clean": old["orders_clean"].unionByName(lines),
        "orders_quarantine": quarantine,
        "order_enriched": old["order_enriched"].unionByName(enriched),
        "profit_aggregate": totals.groupBy(*model.AGGREGATE_KEYS).agg(
            F.sum("total_profit").cast(model.MONEY).alias("total_profit"),
            F.sum("order_line_count").alias("order_line_count")),
    }
    new = {name: stages.stage(df.select(*old[name].columns), name) for name, df in new.items()}
    before, after = (
        tables["orders_clean"].select("row_id").union(tables["orders_quarantine"].select("row_id"))
        for tables in (old, new)
    )
    jobs.enforce_all(
        gates.row_count_gate(before, after),
        gates.row_count_gate(new["orders_clean"], new["order_enriched"]),
        gates.total_gate(new["order_enriched"], new["profit_aggregate"]),
        gates.unique_key_gate(new["orders_clean"], "row_id", "orders_clean"),
    )
    jobs.publish(spark, new, namespace)


def recover_repeated_lines(spark: SparkSession, namespace: str) -> DataFrame:
    """Move one copy of each recovered line from quarantine to the clean lines, and return the recovered lines."""
    stages = Stager(spark, "recovery")
    rejected = spark.table(qualified(namespace, "orders_quarantine"))
    numbered = stages.stage(rejected.withColumn("_line", F.monotonically_increasing_id()), "numbered")
    recovered = stages.stage(recovered_lines(numbered), "recovered")
    moved = numbered.join(recovered.select("row_id"), "row_id", "left_semi").groupBy("row_id").agg(
        F.min("_line").alias("_line"))
    left = numbered.join(moved.select("_line"), "_line", "left_anti").drop("_line")
    accept_lines(spark, namespace, stages, recovered.select(*model.ORDER_COLUMNS), left)
    return recovered


def repaired_lines(rejected: DataFrame, clean: DataFrame) -> DataFrame:
    """Rejected lines that break only rules in ``REPAIRABLE``, with the faulted columns taken from their order.

    A column is taken if all clean lines with the same ``order_id`` hold one value. Lines for which a faulted column
    finds none, or which would ship before the order date, are left out. ``repaired_columns`` names what was taken.
    """
    codes = F.split("dq_error_reason", r"\|")
    faulted = {column: F.array_contains(codes, code) for column, code in REPAIRABLE.items()}
    asking = rejected.where(
        (F.col("dq_error_reason") != "") & (F.size(F.array_except(codes, F.array(*map(F.lit, REPAIRABLE.values())))) == 0))
    orders = clean.join(asking.select("order_id").distinct(), "order_id", "left_semi").groupBy("order_id").agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in REPAIRABLE])
    filled = asking.join(orders, "order_id").withColumn(
        "repaired_columns", F.concat_ws(", ", *[F.when(is_faulted, F.lit(c)) for c, is_faulted in faulted.items()])
    ).withColumns({c: F.when(is_faulted, F.col(f"_{c}")).otherwise(F.col(c)) for c, is_faulted in faulted.items()})
    whole = filled.dropna(subset=list(REPAIRABLE)).where("ship_date >= order_date")
    return whole.withColumn("order_year", F.year("order_date")).select(*model.ORDER_COLUMNS, "repaired_columns")


def repair_lines_from_order(spark: SparkSession, namespace: str) -> DataFrame:
    """Move lines that their order's clean lines can complete from quarantine to the clean lines, and return them.

    Their ``row_id`` stands on no other line, for a repeated one is a fault that no order can mend.
    """
    stages = Stager(spark, "repair")
    clean, rejected = (spark.table(qualified(namespace, name)) for name in ("orders_clean", "orders_quarantine"))
    repaired = stages.stage(repaired_lines(rejected, clean), "repaired")
    left = rejected.join(repaired.select("row_id"), "row_id", "left_anti")
    accept_lines(spark, namespace, stages, repaired.drop("repaired_columns"), left)
    return repaired


def _transformed(spark: SparkSession, source_dir: str, clock: dt.datetime) -> str:
    """Build the sales tables from a folder of extracts; returns their namespace."""
    source, namespace = SourceFolder(spark, source_dir), jobs.fresh_namespace()
    jobs.transform_job(
        spark, source.customers, source.products, source.orders, namespace, clock, check_keys=False)
    return namespace


def recover_repeated_lines_query(
    spark: SparkSession, source_dir: str, clock: dt.datetime = jobs.DEFAULT_CLOCK
) -> DataFrame:
    """Build the sales tables from a folder of extracts, then recover the repeated lines in them."""
    return recover_repeated_lines(spark, _transformed(spark, source_dir, clock))


def repair_lines_from_order_query(
    spark: SparkSession, source_dir: str, clock: dt.datetime = jobs.DEFAULT_CLOCK
) -> DataFrame:
    """Build the sales tables from a folder of extracts, then repair lines from their orders."""
    return repair_lines_from_order(spark, _transformed(spark, source_dir, clock))
