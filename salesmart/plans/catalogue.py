"""What order lines say about the catalogue: likely meant products, joint purchases, typical prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import Stager, scratch_path
from salesmart.operators.similar import near_strings

#: Size parameter of the stored price summaries; their rank error stays below 0.5%.
SKETCH_SIZE = 1024
PERCENTILES = (10, 50, 90, 99)


def suggest_product_ids(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products that each unmatched product ID may have meant.

    These are the IDs with the fewest typing errors between, at most two. An ID without any has one row with NULL in
    the candidate's columns. ``paid_unit_price`` is what its lines show as price per unit before discount.
    """
    per_id = clean.groupBy("product_id").agg(
        F.count("*").alias("line_count"), F.sum("price").alias("paid"),
        F.sum(F.col("quantity") * (1 - F.col("discount"))).alias("units"))
    paid = F.when(F.col("units") != 0, F.col("paid").cast("double") / F.col("units").cast("double"))
    stages = Stager(clean.sparkSession, "suggestions")
    products = stages.stage(products, "products")
    unmatched = stages.stage(per_id.join(products.select("product_id"), "product_id", "left_anti").select(
        "product_id", "line_count", paid.alias("paid_unit_price")), "unmatched")
    near = near_strings(unmatched, products, "product_id")
    least = near.withColumn("least", F.min("distance").over(Window.partitionBy("left"))).filter("distance = least")
    candidates = least.select(F.col("left").alias("product_id"), F.col("right").alias("candidate_id"), "distance").join(
        products.select(F.col("product_id").alias("candidate_id"), "canonical_product_name", "min_unit_price", "max_unit_price"),
        "candidate_id")
    return unmatched.join(candidates, "product_id", "left").select(
        "product_id", "line_count", "paid_unit_price", "candidate_id", "distance", "canonical_product_name", "min_unit_price",
        "max_unit_price")


def products_bought_together(clean: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, with their lift.

    A product in fewer orders is in no such pair, so it is left out before any pair is formed.
    """
    held = clean.select("order_id", "product_id").distinct()
    sizes = held.groupBy("product_id").agg(F.count("*").alias("orders")).filter(F.col("orders") >= min_orders)
    often = held.join(sizes, "product_id")
    one, other = (
        often.select("order_id", F.col("product_id").alias(f"product_id_{i}"), F.col("orders").alias(f"orders_{i}")) for i in (1, 2))
    pairs = (
        one.join(other, "order_id").filter("product_id_1 < product_id_2")
        .groupBy("product_id_1", "product_id_2", "orders_1", "orders_2").agg(F.count("*").alias("order_count"))
        .filter(F.col("order_count") >= min_orders)
    )
    all_orders = clean.select(F.count_distinct("order_id")).scalar()
    lift = F.col("order_count").cast("double") * all_orders / (F.col("orders_1").cast("double") * F.col("orders_2"))
    return pairs.select(
        "product_id_1", "product_id_2", "order_count", "orders_1", "orders_2", lift.alias("lift"))


def price_summaries(enriched: DataFrame) -> DataFrame:
    """One summary of unit prices per category and month; its size does not grow with the lines."""
    price = F.col("price").cast("double") / F.col("quantity")
    return enriched.groupBy("product_category", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("line_count"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("prices"))


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Line count and estimated price quantiles per category and year, from stored summaries alone."""
    years = summaries.groupBy("product_category", F.year("month").alias("order_year")).agg(
        F.sum("line_count").alias("line_count"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    return years.select(
        "product_category", "order_year", "line_count",
        *[F.kll_sketch_get_quantile_double("prices", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])


def stored_price_quantiles(spark: SparkSession, enriched: DataFrame, path: str | None = None) -> DataFrame:
    """Store the summaries under ``path``, a new folder unless given, and answer from there."""
    path = path or scratch_path(spark, "price-summaries")
    price_summaries(enriched).write.mode("overwrite").parquet(path)
    return price_quantiles(spark.read.parquet(path))
