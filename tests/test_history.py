"""Customer versions, restated profit and moving prices over several loads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import history, model
from salesmart.plans import queries as q
from tests import rows


def day(n):
    return dt.datetime(2017, n, 5)


def test_each_past_dimension_can_be_read_back(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/customers_raw.parquet").cache()
    versions = history.customer_dimension_history(raw).cache()
    loads = [r[0] for r in raw.select("ingestion_timestamp").distinct().orderBy("ingestion_timestamp").collect()]
    for load in (loads[0], loads[len(loads) // 2], loads[-1]):
        then = model.customer_dimension(raw.where(F.col("ingestion_timestamp") <= load)).drop("source_record_count")
        found = versions.where(
            (F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") > load))
        ).select(*then.columns)
        assert then.exceptAll(found).isEmpty() and found.exceptAll(then).isEmpty()
    assert versions.where("is_current").count() == model.customer_dimension(raw).count()


def test_last_restatement_is_the_published_profit(spark, odd_dir):
    last = {}
    for r in q.profit_restatements(spark, odd_dir).orderBy("load_month").collect():
        assert r["opening_profit"] == last.get(r["order_year"], 0)
        last[r["order_year"]] = r["closing_profit"]
    published = {r[0]: r[1] for r in q.profit_by_year(spark, odd_dir).collect()}
    assert {y: p for y, p in last.items() if y in published} == published
    assert all(p == 0 for y, p in last.items() if y not in published)


@pytest.mark.parametrize("prices, ratio", [
    ([("10", 1), ("15", 2)], "not listed"),
    ([("10", 1), ("15.01", 2)], 1.501),
    ([("10", 1), ("40", 1), ("12", 2)], 40 / 12),
    ([("10", 1), ("40", 1)], "not listed"),
    ([("0", 1), ("3", 2), ("9", 3)], None),
    ([("0", 1), ("0", 2), ("-5", 3), (None, 4)], "not listed"),
])
def test_price_outliers(spark, prices, ratio):
    schema = "product_id string, category string, sub_category string, product_name string, state string, " \
             "price_per_product decimal(18,4), ingestion_timestamp timestamp"
    raw = [(" p1", "C", "S", "N", "T", p and Decimal(p), day(n)) for p, n in prices]
    found = history.product_price_outliers(spark.createDataFrame(raw, schema)).collect()
    if ratio == "not listed":
        assert not found
    else:
        assert found[0]["product_id"] == "P1" and found[0]["price_ratio"] == (ratio and pytest.approx(ratio))


def test_sums_before_lookups_equal_the_enriched_lines(spark, odd_dir):
    m = q.SalesModel(spark, odd_dir)
    direct = model.profit_aggregate(m.enriched)
    assert direct.schema.simpleString() == m.aggregate.schema.simpleString()
    assert direct.exceptAll(m.aggregate).isEmpty() and m.aggregate.exceptAll(direct).isEmpty()


def test_repeated_null_row_ids_are_not_duplicates(spark):
    checked = model.checked_orders(rows.orders(spark, {"row_id": None}, {"row_id": None}))
    assert {r["dq_error_reason"] for r in checked.collect()} == {"MISSING_ROW_ID"}
