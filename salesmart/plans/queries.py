"""Named queries over a folder of raw extracts.

Each function takes a SparkSession and the folder that holds
``customers_raw``, ``products_raw`` and ``orders_raw`` (and, for the file
scans, the delivered-file tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.functions import clean_person_name, clean_phone, clean_postal_code, normalize_email, normalize_key
from salesmart.functions import parse_day_first_date, trim_spaces
from salesmart.operators import gates
from salesmart.operators.lookup import BROADCAST_BYTES, fits_broadcast
from salesmart.plans import catalogue, currencies, history, losses, model, profile, reports
from salesmart.sources.schemas import REQUIRED_BY_TABLE
from salesmart.sources.tables import SourceFolder

# Rejection time stamped on quarantined lines when the caller gives none.
DEFAULT_CLOCK = dt.datetime(2018, 1, 1, 0, 0, 0)


class SalesModel:
    """The sales tables of one source folder, built lazily but for the repeated
    order-line keys and the looked-up columns of the dimensions, which are stored when first used.

    Spark splits the lines of a customer with a large share of all lines over tasks only if the join's other side
    is a plain scan, not the aggregate that builds the dimension."""

    def __init__(
        self, spark: SparkSession, source_dir: str, clock: dt.datetime = DEFAULT_CLOCK, broadcast_bytes: int = BROADCAST_BYTES
    ):
        self.spark = spark
        self.broadcast_bytes = broadcast_bytes
        self.src = SourceFolder(spark, source_dir)
        self.clock = clock

    @property
    def customers(self) -> DataFrame:
        return model.customer_dimension(self.src.customers)

    @property
    def products(self) -> DataFrame:
        return model.product_dimension(self.src.products)

    @cached_property
    def customer_names(self) -> DataFrame:
        return Stager(self.spark, "lookup").stage(self.customers.select(*model.CUSTOMER_LOOKUP), "customers")

    @cached_property
    def product_categories(self) -> DataFrame:
        return Stager(self.spark, "lookup").stage(self.products.select(*model.PRODUCT_LOOKUP), "products")

    @cached_property
    def checked(self) -> DataFrame:
        return model.checked_orders(self.src.orders, stager=Stager(self.spark, "repeated"))

    @property
    def clean(self) -> DataFrame:
        return model.orders_clean(self.checked)

    @property
    def quarantine(self) -> DataFrame:
        return model.orders_quarantine(self.checked, self.clock)

    @property
    def enriched(self) -> DataFrame:
        names, categories = self.customer_names, self.product_categories
        return model.enriched_orders(
            self.clean, names, categories, fits_broadcast(names, self.broadcast_bytes),
            fits_broadcast(categories, self.broadcast_bytes))

    @property
    def aggregate(self) -> DataFrame:
        return model.profit_aggregate_from_lines(self.clean, self.customer_names, self.product_categories)


# ------------------------------------------------------- column-level steps


def standardize_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    o = SourceFolder(spark, source_dir).orders
    return o.select(
        "row_id",
        trim_spaces("order_id").alias("order_id"),
        normalize_key("customer_id").alias("customer_id"),
        normalize_key("product_id").alias("product_id"),
    )


def clean_customer_name(spark: SparkSession, source_dir: str) -> DataFrame:
    c = SourceFolder(spark, source_dir).customers
    raw, name, flag = clean_person_name("customer_name")
    return c.select(
        normalize_key("customer_id").alias("customer_id"),
        raw.alias("customer_name_raw"),
        name.alias("customer_name"),
        flag.alias("customer_name_quality_flag"),
    )


def clean_postal_code_query(spark: SparkSession, source_dir: str) -> DataFrame:
    c = SourceFolder(spark, source_dir).customers
    return c.select(
        normalize_key("customer_id").alias("customer_id"),
        F.col("postal_code").alias("postal_code_raw"),
        clean_postal_code("postal_code").alias("postal_code"),
    )


def check_email(spark: SparkSession, source_dir: str) -> DataFrame:
    c = SourceFolder(spark, source_dir).customers
    email, flag = normalize_email("email")
    return c.select(
        normalize_key("customer_id").alias("customer_id"), email.alias("email"), flag.alias("email_quality_flag")
    )


def clean_phone_query(spark: SparkSession, source_dir: str) -> DataFrame:
    c = SourceFolder(spark, source_dir).customers
    phone, flag = clean_phone("phone")
    return c.select(
        normalize_key("customer_id").alias("customer_id"), phone.alias("phone"), flag.alias("phone_quality_flag")
    )


def drop_blank_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.prepare_products(SourceFolder(spark, source_dir).products)


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    o = SourceFolder(spark, source_dir).orders
    order_date = parse_day_first_date("order_date")
    return o.select(
        "row_id",
        order_date.alias("order_date"),
        parse_day_first_date("ship_date").alias("ship_date"),
        F.year(order_date).cast("int").alias("order_year"),
    )


def type_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = model.typed_orders(SourceFolder(spark, source_dir).orders)
    return typed.select("row_id", "quantity", "price", "discount", "profit")


def order_rule_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).checked.select("row_id", "order_id", "dq_error_reason", "is_valid")


# ------------------------------------------------------------------ tables


def checked_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).checked


def orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).clean


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).quarantine


def duplicate_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.duplicate_row_ids(SourceFolder(spark, source_dir).orders)


def best_customer_record(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = model.prepare_customers(SourceFolder(spark, source_dir).customers)
    best = model.best_customer_rows(prepared, count_column=None)
    return best.select("customer_id", "customer_name", "email", "completeness_score")


def customer_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.customer_source_counts(SourceFolder(spark, source_dir).customers)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).customers


def consolidate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.consolidate_products(model.prepare_products(SourceFolder(spark, source_dir).products))


def product_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.product_conflicts(model.prepare_products(SourceFolder(spark, source_dir).products))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).products


def lookup_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    out = model.lookup_customers(m.clean, m.customer_names)
    return out.select("row_id", "customer_id", "customer_name", "customer_country", "customer_lookup_status")


def lookup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    out = model.lookup_products(m.clean, m.product_categories)
    return out.select("row_id", "product_id", "product_category", "product_sub_category", "product_lookup_status")


def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).enriched


def lookup_broadcast(spark: SparkSession, source_dir: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Enriched lines with each dimension broadcast when the looked-up columns take
    at most ``max_bytes``; the result equals the unhinted join's."""
    m = SalesModel(spark, source_dir)
    customers, products = m.customers, m.products
    return model.enriched_orders(
        m.clean, customers, products,
        fits_broadcast(customers.select(*model.CUSTOMER_LOOKUP), max_bytes),
        fits_broadcast(products.select(*model.PRODUCT_LOOKUP), max_bytes),
    )


def profit_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel(spark, source_dir).aggregate


# ----------------------------------------------------------------- reports


def profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year(SalesModel(spark, source_dir).aggregate)


def profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year_category(SalesModel(spark, source_dir).aggregate)


def profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer(SalesModel(spark, source_dir).aggregate)


def profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer_year(SalesModel(spark, source_dir).aggregate)


def profit_by_year_from_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year_from_orders(SalesModel(spark, source_dir).clean)


def top_customers_by_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers_by_year(SalesModel(spark, source_dir).aggregate, k)


def loss_lines_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.loss_lines_by_year_category(SalesModel(spark, source_dir).enriched)


def lookup_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lookup_status_counts(SalesModel(spark, source_dir).enriched)


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarantine_reason_counts(SalesModel(spark, source_dir).quarantine)


def quarantine_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarantine_code_counts(SalesModel(spark, source_dir).checked)


def customer_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_flag_counts(SalesModel(spark, source_dir).customers)


def product_conflict_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_conflict_list(SalesModel(spark, source_dir).products)


def unmatched_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return reports.unmatched_keys(m.clean, m.products, "product_id")


def unmatched_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return reports.unmatched_keys(m.clean, m.customers, "customer_id")


# ------------------------------------------------------ changes between loads


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_dimension_history(SourceFolder(spark, source_dir).customers)


def profit_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.profit_restatements(SourceFolder(spark, source_dir).orders)


def product_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_price_outliers(SourceFolder(spark, source_dir).products)


def profit_by_segment_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.profit_by_segment_at_order_date(
        SalesModel(spark, source_dir).clean, customer_dimension_history(spark, source_dir))


# --------------------------------------------------------------- catalogue


def suggest_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return catalogue.suggest_product_ids(m.clean, m.products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.products_bought_together(SalesModel(spark, source_dir).clean)


def price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.stored_price_quantiles(spark, SalesModel(spark, source_dir).enriched)


def profit_by_year_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return currencies.profit_by_year_currency(
        spark, m.clean, m.src.table("order_currencies_raw"), m.src.table("exchange_rates_raw"))


def predict_loss_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return losses.predict_loss_lines(spark, SalesModel(spark, source_dir).enriched)


# ---------------------------------------------------------------- profiles


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return profile.source_profile(
        m.src.customers, m.src.products, m.src.orders, m.clean, m.customers, m.products
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceFolder(spark, source_dir)
    return profile.approx_source_profile(s.customers, s.products, s.orders)


def approx_product_variant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.approx_product_variant_counts(model.prepare_products(SourceFolder(spark, source_dir).products))


def late_line_profit_by_load_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.late_line_profit_by_load_month(SourceFolder(spark, source_dir).orders)


def lineage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.lineage_row_counts(SourceFolder(spark, source_dir).orders)


# ------------------------------------------------------------------- gates


def gate_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceFolder(spark, source_dir)
    tables = {name: (s.table(name), required) for name, required in REQUIRED_BY_TABLE.items()}
    return gates.required_columns_gate(spark, tables)


def gate_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return gates.unique_key_gate(m.customers, "customer_id", "customers_enriched").unionByName(
        gates.unique_key_gate(m.products, "product_id", "products_enriched")
    )


def gate_composite_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    checks = [
        ("profit_aggregate", m.aggregate, model.AGGREGATE_KEYS),
        ("orders_clean", m.clean, ("order_id", "product_id")),
        ("products_raw", model.prepare_products(m.src.products), ("product_id", "state")),
    ]
    return reduce(DataFrame.unionByName, [gates.composite_key_gate(df, keys, name) for name, df, keys in checks])


def gate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel(spark, source_dir)
    return gates.row_count_gate(m.clean, m.enriched)


def gate_profit_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both totals from one pass over the enriched lines: each group's plain sum, and its profit as reported."""
    groups = SalesModel(spark, source_dir).enriched.groupBy(*model.AGGREGATE_KEYS).agg(F.sum("profit").alias("profit"))
    total = [F.coalesce(F.sum(column), F.lit(0)).cast(gates.MONEY_TOTAL)
             for column in (F.col("profit"), F.col("profit").cast(model.MONEY))]
    return gates.compared_totals(groups.agg(total[0].alias("detail_total"), total[1].alias("aggregate_total")))


# ------------------------------------------------------------ file scans



# Run id and load time stamped by the lineage query when none is given.
DEFAULT_RUN_ID = "00000000-0000-0000-0000-000000000000"
DEFAULT_LOAD_TIME = dt.datetime(2018, 1, 2, 3, 0, 0)
