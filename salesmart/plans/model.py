"""The sales tables: customer and product dimensions, checked and split
order lines, enriched lines and the profit aggregate.

Every function is lazy and takes raw or derived DataFrames; only this
module and the reports know the sales column names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.config import Stager
from salesmart.functions import (
    clean_person_name,
    clean_phone,
    clean_postal_code,
    is_blank,
    non_blank_count,
    normalize_email,
    normalize_key,
    parse_day_first_date,
    round_half_up,
    to_decimal,
    to_integral,
    trim_spaces,
)
from salesmart.operators.dedupe import best_record, key_counts
from salesmart.operators.gates import check_required_columns
from salesmart.operators.lookup import left_lookup
from salesmart.operators.rules import Rule, apply_rules, mark_repeated_keys, repeated_keys, split_by_validity
from salesmart.sources.schemas import CUSTOMER_REQUIRED, ORDER_REQUIRED, PRODUCT_REQUIRED

MONEY = T.DecimalType(18, 2)
UNIT_PRICE = T.DecimalType(18, 4)
FRACTION = T.DecimalType(5, 2)

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name_raw", "customer_name", "email", "phone", "address", "segment",
    "country", "city", "state", "postal_code", "region",
    "customer_name_quality_flag", "email_quality_flag", "phone_quality_flag",
)
# Values that count towards a customer row's completeness.
COMPLETENESS_COLUMNS = ("customer_name", "email", "phone", "address", "country", "city", "state", "postal_code")

ORDER_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "order_year",
)
ENRICHED_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "order_year", "ship_mode", "customer_id",
    "customer_name", "customer_country", "product_id", "product_category", "product_sub_category",
    "quantity", "price", "discount", "profit", "customer_lookup_status", "product_lookup_status",
)
AGGREGATE_KEYS = ("order_year", "product_category", "product_sub_category", "customer_id", "customer_name")


def _optional(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


# ---------------------------------------------------------------- customers


def prepare_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned customer rows, one per source row, with their completeness score;
    ``keep`` names source columns passed through unchanged."""
    check_required_columns(raw, CUSTOMER_REQUIRED)
    name_raw, name, name_flag = clean_person_name("customer_name")
    email, email_flag = normalize_email("email")
    phone, phone_flag = clean_phone("phone")
    prepared = raw.select(
        normalize_key("customer_id").alias("customer_id"),
        name_raw.alias("customer_name_raw"),
        name.alias("customer_name"),
        email.alias("email"),
        phone.alias("phone"),
        trim_spaces(_optional(raw, "address")).alias("address"),
        trim_spaces(_optional(raw, "segment")).alias("segment"),
        trim_spaces("country").alias("country"),
        trim_spaces(_optional(raw, "city")).alias("city"),
        trim_spaces(_optional(raw, "state")).alias("state"),
        clean_postal_code("postal_code").alias("postal_code"),
        trim_spaces(_optional(raw, "region")).alias("region"),
        name_flag.alias("customer_name_quality_flag"),
        email_flag.alias("email_quality_flag"),
        phone_flag.alias("phone_quality_flag"),
        *keep,
    )
    return prepared.withColumn("completeness_score", non_blank_count(*COMPLETENESS_COLUMNS))


def best_customer_rows(prepared: DataFrame, count_column: str | None = "source_record_count") -> DataFrame:
    """The most complete prepared row per customer_id (ties: name, then email)."""
    order = [-F.col("completeness_score"), F.col("customer_name"), F.col("email")]
    return best_record(prepared, "customer_id", order, count_column=count_column)


def customer_dimension(raw: DataFrame) -> DataFrame:
    """One cleaned, most complete row per customer with its source row count."""
    best = best_customer_rows(prepare_customers(raw))
    return best.select(*CUSTOMER_COLUMNS, "source_record_count")


def customer_source_counts(raw: DataFrame) -> DataFrame:
    keyed = raw.select(normalize_key("customer_id").alias("customer_id"))
    return key_counts(keyed, "customer_id", "source_record_count")


# ----------------------------------------------------------------- products


def prepare_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue rows with a normalized key, trimmed text and typed price;
    rows whose key is blank are dropped. ``keep`` names source columns passed
    through unchanged."""
    check_required_columns(raw, PRODUCT_REQUIRED)
    rows = raw.select(
        normalize_key("product_id").alias("product_id"),
        trim_spaces("category").alias("category"),
        trim_spaces("sub_category").alias("sub_category"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces(_optional(raw, "state")).alias("state"),
        to_decimal("price_per_product", 18, 4).alias("unit_price"),
        *keep,
    )
    return rows.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))


def _consolidation_aggs() -> list[Column]:
    return [
        F.min("category").alias("category"),
        F.min("sub_category").alias("sub_category"),
        F.min("product_name").alias("canonical_product_name"),
        F.count(F.lit(1)).alias("source_record_count"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    ]


def _variant_aggs() -> list[Column]:
    return [
        F.count_distinct("product_name").alias("product_name_count"),
        F.count_distinct("category").alias("category_count"),
        F.count_distinct("sub_category").alias("sub_category_count"),
        F.count_distinct("state").alias("state_count"),
    ]


def _conflict_flags() -> list[Column]:
    return [
        (F.col("product_name_count") > 1).alias("product_name_conflict_flag"),
        (F.col("category_count") > 1).alias("category_conflict_flag"),
        (F.col("sub_category_count") > 1).alias("sub_category_conflict_flag"),
    ]


def consolidate_products(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("product_id").agg(*_consolidation_aggs())


def product_conflicts(prepared: DataFrame) -> DataFrame:
    """Exact distinct counts per product and the conflict flags.

    Catalyst plans several distinct counts as an Expand followed by an
    aggregate on (product, attribute, value): each value's rows are combined
    map-side before any shuffle, so a product listed very often is spread
    over many tasks instead of being collected into one.
    """
    counts = prepared.groupBy("product_id").agg(*_variant_aggs())
    return counts.select("*", *_conflict_flags())


PRODUCT_COLUMNS = (
    "product_id", "category", "sub_category", "canonical_product_name", "source_record_count",
    "product_name_count", "category_count", "sub_category_count", "state_count",
    "min_unit_price", "max_unit_price",
    "product_name_conflict_flag", "category_conflict_flag", "sub_category_conflict_flag",
)


def product_dimension(raw: DataFrame) -> DataFrame:
    """Consolidated attributes, price range, distinct counts and flags, in one aggregate."""
    agg = prepare_products(raw).groupBy("product_id").agg(*_consolidation_aggs(), *_variant_aggs())
    return agg.select("*", *_conflict_flags()).select(*PRODUCT_COLUMNS)


# ------------------------------------------------------------------- orders


def typed_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardized keys, parsed dates and typed numbers, one row per source row.

    ``keep`` names source columns (such as lineage) passed through unchanged.
    """
    check_required_columns(raw, ORDER_REQUIRED)
    types = {f.name: f.dataType for f in raw.schema.fields}
    order_date = parse_day_first_date("order_date")
    return raw.select(
        to_integral("row_id", T.LongType(), types["row_id"]).alias("row_id"),
        trim_spaces("order_id").alias("order_id"),
        order_date.alias("order_date"),
        parse_day_first_date("ship_date").alias("ship_date"),
        trim_spaces("ship_mode").alias("ship_mode"),
        normalize_key("customer_id").alias("customer_id"),
        normalize_key("product_id").alias("product_id"),
        to_integral("quantity", T.IntegerType(), types["quantity"]).alias("quantity"),
        to_decimal("price", 18, 2).alias("price"),
        to_decimal("discount", 5, 2).alias("discount"),
        round_half_up(to_decimal("profit", 18, 4), 2).alias("profit"),
        F.year(order_date).cast("int").alias("order_year"),
        *[F.col(k) for k in keep],
    )


def order_rules(repeated_flag: str = "_repeated_row_id") -> list[Rule]:
    """The thirteen order-line rules, in reporting order."""
    c = F.col
    return [
        Rule("MISSING_ROW_ID", c("row_id").isNull()),
        Rule("DUPLICATE_ROW_ID", c(repeated_flag)),
        Rule("MISSING_ORDER_ID", is_blank("order_id")),
        Rule("INVALID_ORDER_DATE", c("order_date").isNull()),
        Rule("INVALID_SHIP_DATE", c("ship_date").isNull()),
        Rule(
            "SHIP_DATE_BEFORE_ORDER_DATE",
            c("order_date").isNotNull() & c("ship_date").isNotNull() & (c("ship_date") < c("order_date")),
        ),
        Rule("MISSING_SHIP_MODE", is_blank("ship_mode")),
        Rule("MISSING_CUSTOMER_ID", is_blank("customer_id")),
        Rule("MISSING_PRODUCT_ID", is_blank("product_id")),
        Rule("INVALID_QUANTITY", c("quantity").isNull() | (c("quantity") <= 0)),
        Rule("INVALID_PRICE", c("price").isNull() | (c("price") < 0)),
        Rule("INVALID_DISCOUNT", c("discount").isNull() | (c("discount") < 0) | (c("discount") > 1)),
        Rule("MISSING_PROFIT", c("profit").isNull()),
    ]



def rule_codes() -> tuple[str, ...]:
    """The rule codes in reporting order."""
    return tuple(r.code for r in order_rules())


def check_typed_orders(typed: DataFrame, keep: tuple[str, ...] = (), stager: Stager | None = None) -> DataFrame:
    """Attach dq_error_reason and is_valid to typed order lines."""
    flag = "_repeated_row_id"
    marked = mark_repeated_keys(typed, "row_id", flag, stager)
    checked = apply_rules(marked, order_rules(flag))
    return checked.select(*ORDER_COLUMNS, "dq_error_reason", "is_valid", *keep)


def checked_orders(raw: DataFrame, keep: tuple[str, ...] = (), stager: Stager | None = None) -> DataFrame:
    """Every order line, standardized and typed, with its rule failures;
    ``keep`` passes source columns such as lineage through. With ``stager``
    the repeated keys are stored first, see ``mark_repeated_keys``."""
    return check_typed_orders(typed_orders(raw, keep), keep, stager)


def duplicate_row_ids(raw: DataFrame) -> DataFrame:
    typed = raw.select(to_integral("row_id", T.LongType(), raw.schema["row_id"].dataType).alias("row_id"))
    return repeated_keys(typed, "row_id")


def split_orders(checked: DataFrame, clock: dt.datetime | Column) -> tuple[DataFrame, DataFrame]:
    """orders_clean and orders_quarantine; rejected rows carry ``clock``."""
    stamp = clock if isinstance(clock, Column) else F.lit(clock).cast("timestamp")
    return split_by_validity(checked, rejected_at=stamp)


def orders_clean(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("is_valid")).select(*ORDER_COLUMNS)


def orders_quarantine(checked: DataFrame, clock: dt.datetime | Column) -> DataFrame:
    return split_orders(checked, clock)[1]


# --------------------------------------------------------------- enrichment


# Dimension columns that the lookups read.
CUSTOMER_LOOKUP = ("customer_id", "customer_name", "country")
PRODUCT_LOOKUP = ("product_id", "category", "sub_category")


def lookup_customers(clean: DataFrame, customers: DataFrame, broadcast: bool = False) -> DataFrame:
    return left_lookup(
        clean,
        customers,
        "customer_id",
        {"customer_name": "customer_name", "customer_country": "country"},
        status_column="customer_lookup_status",
        broadcast=broadcast,
    )


def lookup_products(clean: DataFrame, products: DataFrame, broadcast: bool = False) -> DataFrame:
    return left_lookup(
        clean,
        products,
        "product_id",
        {"product_category": "category", "product_sub_category": "sub_category"},
        status_column="product_lookup_status",
        status_from="category",
        broadcast=broadcast,
    )


def enriched_orders(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast_customers: bool = False,
    broadcast_products: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Valid lines with customer and product attributes; never loses or adds a line.

    ``keep`` names further columns of the lines, passed through unchanged."""
    with_customers = lookup_customers(clean, customers, broadcast_customers)
    with_products = lookup_products(with_customers, products, broadcast_products)
    return with_products.withColumn("profit", round_half_up("profit", 2)).select(*ENRICHED_COLUMNS, *keep)


def profit_aggregate(enriched: DataFrame) -> DataFrame:
    """Profit and line count per year, category, sub-category and customer."""
    return enriched.groupBy(*AGGREGATE_KEYS).agg(
        F.sum("profit").cast(MONEY).alias("total_profit"),
        F.count(F.lit(1)).alias("order_line_count"),
    )


def profit_aggregate_from_lines(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``profit_aggregate`` of the enriched lines, without enriching each line.

    Lines are summed per year, customer and product before the lookups, so
    only those sums are shuffled and joined, and a customer with a large share
    of all lines costs one partial row per task, year and product.
    """
    sums = clean.groupBy("order_year", "customer_id", "product_id").agg(
        F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines")
    )
    named = lookup_products(lookup_customers(sums, customers), products)
    return named.groupBy(*AGGREGATE_KEYS).agg(
        F.sum("profit").cast(MONEY).alias("total_profit"), F.sum("lines").alias("order_line_count")
    )
