"""Profit per currency in which orders were billed, in US dollars and converted at the day's rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.functions import normalize_key, trim_spaces
from salesmart.operators import gates
from salesmart.plans import model

HOME, UNKNOWN = "USD", "Unknown"


def order_currencies(billing: DataFrame) -> DataFrame:
    """One currency per order: that of the latest billing record; on a tie, the smallest code."""
    records = billing.select(
        trim_spaces("order_id").alias("order_id"), normalize_key("currency").alias("currency"),
        (-F.unix_micros("ingestion_timestamp")).alias("age")).where("order_id IS NOT NULL AND currency != ''")
    return records.groupBy("order_id").agg(F.min(F.struct("age", "currency")).alias("latest")).select("order_id", "latest.currency")


def published_rates(rates: DataFrame) -> DataFrame:
    """Units per US dollar, once for each currency and day: the latest loaded, then the lowest.

    NULL, zero and negative rates are ignored, and so are rates of the US dollar.
    """
    known = rates.select(
        normalize_key("currency").alias("currency"), "rate_date", F.col("units_per_usd").alias("rate"),
        (-F.unix_micros("ingestion_timestamp")).alias("age"),
    ).where((F.col("rate") > 0) & F.col("rate_date").isNotNull() & ~F.col("currency").isin("", HOME))
    return known.groupBy("currency", "rate_date").agg(F.min(F.struct("age", "rate")).alias("latest")).select(
        "currency", "rate_date", "latest.rate")


def fill_days(published: DataFrame, last_day: dt.date | None) -> DataFrame:
    """The rate of every day up to ``last_day``; a day without one takes the latest before it."""
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date"))
    return published.withColumn("until", until).select(
        "currency", "rate", F.explode(F.sequence("rate_date", "until")).alias("rate_date"))


def convert_lines(lines: DataFrame, billing: DataFrame, rates: DataFrame) -> DataFrame:
    """``lines`` with ``currency`` and ``converted_profit``, which is NULL without a rate.

    After the last published day the last rates hold, so the lookup is a plain equality join on currency and day;
    its small side has one row per currency and day, whatever the number of orders.
    """
    published = published_rates(rates)
    last_day = published.agg(F.max("rate_date")).first()[0]
    calendar = fill_days(published, last_day)
    billed = lines.join(order_currencies(billing), "order_id", "left").withColumns({
        "currency": F.coalesce("currency", F.lit(UNKNOWN)),
        "rate_date": F.least("order_date", F.lit(last_day).cast("date")),
    }).join(calendar, ["currency", "rate_date"], "left")
    rate = F.when(F.col("currency") == HOME, F.lit(1)).otherwise(F.col("rate")).cast("decimal(18,6)")
    return billed.withColumn("converted_profit", F.round(F.col("profit") * rate, 2)).drop("rate_date", "rate")


def profit_by_year_currency(spark: SparkSession, clean: DataFrame, billing: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines and profit per order year and currency, in this order, all in US dollars and those with a rate converted.

    Raises ``GateError`` if the profit in US dollars differs from that of the ``clean`` order lines.
    """
    converted = F.col("converted_profit")
    report = convert_lines(clean, billing, rates).groupBy("order_year", "currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("profit").cast(model.MONEY).alias("total_profit"),
        F.count(converted).alias("converted_lines"),
        F.coalesce(F.sum(converted), F.lit(0)).cast("decimal(38,2)").alias("converted_profit"),
    )
    stored = Stager(spark, "currencies").stage(report, "report")
    gates.enforce(gates.total_gate(clean, stored))
    return stored.orderBy("order_year", "currency")
