"""What changed between loads: customer versions, restated profit, moving list prices.

A load is identified by its ``ingestion_timestamp``. Rows are first reduced to
one per key and load, combined map-side, so the windows that compare loads
hold as many rows per key as there were loads, however often a key occurs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.rules import apply_rules
from salesmart.plans import model
from salesmart.plans.profile import utc_date

LOADED = "ingestion_timestamp"


def customer_dimension_history(customers_raw: DataFrame) -> DataFrame:
    """Every version of each customer's dimension row with its period of validity.

    The best row so far is a running minimum over loads, so a version starts
    exactly where that minimum drops. ``valid_to`` is the load that replaced
    the version, NULL for the current one. NULL keys form one customer.
    """
    prepared = model.prepare_customers(customers_raw, keep=(LOADED,))
    attributes = [c for c in model.CUSTOMER_COLUMNS if c != "customer_id"]
    rank = F.struct((-F.col("completeness_score")).alias("score"), F.col("customer_name").alias("first"),
                    F.col("email").alias("second"), *attributes)
    per_load = prepared.groupBy("customer_id", LOADED).agg(F.min(rank).alias("best"))
    loads = Window.partitionBy("customer_id").orderBy(LOADED)
    so_far = per_load.withColumn("best", F.min("best").over(loads.rowsBetween(Window.unboundedPreceding, 0)))
    before = so_far.withColumn("before", F.lag("best").over(loads))
    versions = before.where(F.col("before").isNull() | (F.col("best") != F.col("before")))
    valid_to = F.lead(LOADED).over(loads)
    return versions.select(
        "customer_id",
        *[F.col(f"best.{c}").alias(c) for c in attributes],
        F.col(LOADED).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def profit_by_segment_at_order_date(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Profit per order year and the segment that each line's customer had when ordering.

    ``versions`` is the customer history. The version valid at the start of the order date (UTC) counts; the first one
    counts for earlier lines too, so each line meets exactly one. Lines are summed per customer and day before
    the join, so a customer with very many lines costs one row a day.
    """
    first = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")).isNull()
    periods = versions.select(
        "customer_id", "segment", F.when(~first, F.unix_micros("valid_from")).alias("start"), F.unix_micros("valid_to").alias("end"))
    days = clean.groupBy("customer_id", "order_year", "order_date").agg(
        F.count("*").alias("lines"), F.sum("profit").alias("profit"))
    moment = F.unix_date("order_date").cast("long") * 86_400_000_000
    days = days.withColumn("moment", moment)
    valid = (
        (days["customer_id"] == periods["customer_id"]) & (periods["start"].isNull() | (periods["start"] <= days["moment"]))
        & (periods["end"].isNull() | (periods["end"] > days["moment"])))
    placed = days.join(periods, valid, "left").select(
        days["customer_id"], "order_year", F.coalesce("segment", F.lit("Unknown")).alias("segment"), "lines", "profit")
    customers = placed.groupBy("order_year", "segment", "customer_id").agg(F.sum("lines").alias("lines"), F.sum("profit").alias("profit"))
    return customers.groupBy("order_year", "segment").agg(
        F.sum("lines").alias("line_count"), F.count("*").alias("customer_count"), F.sum("profit").cast(model.MONEY).alias("total_profit"))


def profit_restatements(orders_raw: DataFrame) -> DataFrame:
    """How each order year's published profit moved with each month's loads.

    A valid line is published in the month its ``row_id`` first arrives, if it
    arrives once in that month, and withdrawn in the next month that reuses
    the ``row_id``. One row per load month and order year with such a change.
    """
    flag = "_repeated"
    typed = model.typed_orders(orders_raw, keep=(LOADED,)).where(F.col("row_id").isNotNull())
    lines = apply_rules(typed.withColumn(flag, F.lit(False)), model.order_rules(flag)).withColumn(
        "load_month", F.trunc(utc_date(F.col(LOADED)), "month")
    )
    per_month = lines.groupBy("row_id", "load_month").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("is_valid", "order_year", "profit")).alias("line")
    )
    months = Window.partitionBy("row_id").orderBy("load_month")
    published = (
        per_month.withColumn("position", F.row_number().over(months))
        .withColumn("withdrawn", F.lead("load_month").over(months))
        .where((F.col("position") == 1) & (F.col("copies") == 1) & F.col("line.is_valid"))
    )
    changes = published.select(
        F.col("line.order_year").alias("order_year"),
        F.col("line.profit").alias("profit"),
        F.explode(F.array(
            F.struct(F.col("load_month"), F.lit(True).alias("added")),
            F.struct(F.col("withdrawn").alias("load_month"), F.lit(False).alias("added")),
        )).alias("change"),
    ).where(F.col("change.load_month").isNotNull())

    def lines_and_profit(kind: str, those):
        return [
            F.count(F.when(those, 1)).alias(f"{kind}_lines"),
            F.coalesce(F.sum(F.when(those, F.col("profit"))), F.lit(0)).cast(model.MONEY).alias(f"{kind}_profit"),
        ]

    moved = changes.groupBy(F.col("change.load_month").alias("load_month"), "order_year").agg(
        *lines_and_profit("added", F.col("change.added")), *lines_and_profit("withdrawn", ~F.col("change.added"))
    )
    so_far = Window.partitionBy("order_year").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("added_profit") - F.col("withdrawn_profit")
    closing = F.sum(change).over(so_far)
    return moved.select(
        "load_month",
        "order_year",
        (closing - change).cast(model.MONEY).alias("opening_profit"),
        "added_lines",
        "added_profit",
        "withdrawn_lines",
        "withdrawn_profit",
        closing.cast(model.MONEY).alias("closing_profit"),
    )


def product_price_outliers(products_raw: DataFrame, ratio: Decimal = Decimal("1.5")) -> DataFrame:
    """Products with a price above ``ratio`` times one of their prices from another load.

    NULL and negative prices are ignored. ``price_ratio`` is the greatest
    quotient of two prices from different loads, NULL when a price above 0
    meets a price of 0.
    """
    price = F.when(F.col("unit_price") >= 0, F.col("unit_price"))
    per_load = model.prepare_products(products_raw, keep=(LOADED,)).groupBy("product_id", LOADED).agg(
        F.min("product_name").alias("name"), F.min(price).alias("low"), F.max(price).alias("high")
    )
    product = Window.partitionBy("product_id")
    lowest_before, lowest_after = (
        F.min("low").over(product.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        for order in (F.col(LOADED).asc(), F.col(LOADED).desc())
    )
    compared = per_load.withColumn("other_low", F.least(lowest_before, lowest_after))
    high, other = F.col("high"), F.col("other_low")
    from_zero = F.max((high > 0) & (other == 0))
    quotient = F.max(F.when(other > 0, high.cast("double") / other.cast("double")))
    return (
        compared.groupBy("product_id")
        .agg(
            F.min("name").alias("canonical_product_name"),
            F.count("high").alias("extract_count"),
            F.min("low").alias("min_unit_price"),
            F.max("high").alias("max_unit_price"),
            F.when(~F.coalesce(from_zero, F.lit(False)), quotient).alias("price_ratio"),
            F.max(high > F.lit(ratio) * other).alias("listed"),
        )
        .where("listed")
        .drop("listed")
    )
