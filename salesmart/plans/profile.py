"""Source profiles: row and key counts, defects, orphans and lineage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import normalize_email, normalize_key, parse_day_first_date, trim_spaces
from salesmart.operators.sketches import approx_distinct
from salesmart.plans.reports import unmatched_keys


def _long(df: DataFrame, value_type: str = "bigint") -> DataFrame:
    """One-row metrics frame to (metric, value) rows."""
    names = df.columns
    return df.select([F.col(c).cast(value_type) for c in names]).unpivot(
        ids=[], values=names, variableColumnName="metric", valueColumnName="value"
    )


def _is_blank_text(c):
    return c.isNull() | (c == "")


def customer_profile(customers_raw: DataFrame) -> DataFrame:
    key = normalize_key("customer_id")
    name = trim_spaces("customer_name")
    postal = F.regexp_replace(trim_spaces("postal_code"), r"\.0\z", "")
    _, email_flag = normalize_email("email")
    return customers_raw.agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_distinct(key).alias("customer_ids"),
        F.count(F.when(_is_blank_text(name), 1)).alias("customer_missing_names"),
        F.count(F.when(F.col("customer_name").rlike("[0-9]"), 1)).alias("customer_names_with_digits"),
        F.count(F.when(trim_spaces("phone") == "#ERROR!", 1)).alias("customer_error_phones"),
        F.count(F.when(postal.rlike(r"^[0-9]{4}\z"), 1)).alias("customer_four_digit_postal_codes"),
        F.count(F.when(email_flag == "INVALID", 1)).alias("customer_invalid_emails"),
    )


def product_profile(products_raw: DataFrame) -> DataFrame:
    key = normalize_key("product_id")
    keyed = F.when(~_is_blank_text(key), key)
    return products_raw.agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_distinct(keyed).alias("product_ids"),
        (F.count(keyed) - F.count_distinct(keyed)).alias("product_duplicate_rows"),
    )


def order_profile(orders_raw: DataFrame) -> DataFrame:
    order_id = trim_spaces("order_id")
    return orders_raw.agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("row_id").alias("order_row_ids"),
        F.count_distinct(F.when(~_is_blank_text(order_id), order_id)).alias("order_ids"),
    )


def orphan_profile(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    p = unmatched_keys(clean, products, "product_id").agg(
        F.count(F.lit(1)).alias("unmatched_product_ids"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("unmatched_product_lines"),
    )
    c = unmatched_keys(clean, customers, "customer_id").agg(
        F.count(F.lit(1)).alias("unmatched_customer_ids"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("unmatched_customer_lines"),
    )
    return _long(p).unionByName(_long(c))


def source_profile(
    customers_raw: DataFrame,
    products_raw: DataFrame,
    orders_raw: DataFrame,
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Seventeen (metric, value) rows describing the three extracts."""
    parts = [
        _long(customer_profile(customers_raw)),
        _long(product_profile(products_raw)),
        _long(order_profile(orders_raw)),
        orphan_profile(clean, customers, products),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_source_profile(customers_raw: DataFrame, products_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Sketch estimates of the four distinct-key counts, one scan per table."""
    ckey = normalize_key("customer_id")
    pkey = normalize_key("product_id")
    oid = trim_spaces("order_id")
    c = customers_raw.agg(approx_distinct(ckey).alias("customer_ids"))
    p = products_raw.agg(approx_distinct(F.when(~_is_blank_text(pkey), pkey)).alias("product_ids"))
    o = orders_raw.agg(
        approx_distinct("row_id").alias("order_row_ids"),
        approx_distinct(F.when(~_is_blank_text(oid), oid)).alias("order_ids"),
    )
    out = _long(c, "double").unionByName(_long(p, "double")).unionByName(_long(o, "double"))
    return out.withColumnRenamed("value", "estimate")


def approx_product_variant_counts(prepared_products: DataFrame) -> DataFrame:
    """Sketch estimates of the distinct attribute values per product."""
    counts = prepared_products.groupBy("product_id").agg(
        approx_distinct("product_name").alias("product_name_count"),
        approx_distinct("category").alias("category_count"),
        approx_distinct("sub_category").alias("sub_category_count"),
        approx_distinct("state").alias("state_count"),
    )
    return counts.select(
        "*",
        (F.col("product_name_count") > 1).alias("product_name_conflict_flag"),
        (F.col("category_count") > 1).alias("category_conflict_flag"),
        (F.col("sub_category_count") > 1).alias("sub_category_conflict_flag"),
    )


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def lineage_row_counts(orders_raw: DataFrame) -> DataFrame:
    """Rows, distinct keys and late lines per loaded file and run.

    A line is late when its order date falls before the first day of the
    month preceding its load month.
    """
    load_month = F.trunc(utc_date(F.col("ingestion_timestamp")), "month")
    cutoff = F.add_months(load_month, -1)
    late = parse_day_first_date("order_date") < cutoff
    return orders_raw.groupBy("source_file", "pipeline_run_id", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("row_id").alias("row_ids"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
    )


def late_line_profit_by_load_month(orders_raw: DataFrame) -> DataFrame:
    """Valid lines per load month, and those delivered late with their profit.

    A line is late when its order date falls before the first day of the
    month preceding its load month, i.e. it restates a month that was
    already reported. Months are UTC calendar months of the load time.
    """
    from salesmart.plans import model

    checked = model.checked_orders(orders_raw, keep=("ingestion_timestamp",)).where(F.col("is_valid"))
    load_month = F.trunc(utc_date(F.col("ingestion_timestamp")), "month")
    late = F.col("order_date") < F.add_months(F.col("load_month"), -1)
    return (
        checked.withColumn("load_month", load_month)
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(late, 1)).cast("bigint").alias("late_lines"),
            F.coalesce(F.sum(F.when(late, F.col("profit"))), F.lit(0)).cast("decimal(28,2)").alias("late_profit"),
        )
    )
