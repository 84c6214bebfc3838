"""Erasing customers from stored tables. All persons here are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators.gates import GateError
from salesmart.plans import erasure, jobs, reports
from salesmart.sources.tables import create_namespace, overwrite_table, qualified
from tests import rows

CLOCK = dt.datetime(2018, 1, 1)


@pytest.fixture
def stored(spark):
    raw, sales = jobs.fresh_namespace("raw"), jobs.fresh_namespace("sales")
    create_namespace(spark, raw)
    overwrite_table(rows.customers(spark, {}, {"customer_id": " km-000000417\t"}, {"customer_id": None}, {"customer_id": "VT-000000058"}),
                    qualified(raw, "customers_raw"))
    overwrite_table(rows.products(spark), qualified(raw, "products_raw"))
    overwrite_table(rows.orders(spark, {}, {"row_id": 2, "customer_id": " KM-000000417"}, {"row_id": 3, "customer_id": None},
                                {"row_id": 4, "customer_id": "VT-000000058"}, {"row_id": 5, "quantity": 0}, {"row_id": 6, "customer_id": " "}),
                    qualified(raw, "orders_raw"))
    jobs.transform_from_namespace(spark, raw, sales, CLOCK, check_keys=False)
    return raw, sales


def test_persons_go_and_sales_stay(spark, stored):
    raw, sales = stored
    orders = spark.table(qualified(raw, "orders_raw"))
    before = {row.row_id: row for row in orders.collect()}
    profit = reports.profit_by_year_category(spark.table(qualified(sales, "profit_aggregate"))).collect()
    requests = spark.createDataFrame([("km-000000417 ",), (None,), (" ",), ("nobody",)], "customer_id string")
    for again in (False, True):
        out = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(spark, requests, raw, sales, CLOCK).collect()}
        assert set(out) == set(erasure.TABLES) and all(left == 0 for _, _, left in out.values())
        assert all(out[name][0] == out[name][1] for name in erasure.LINE_TABLES)
        assert out["customers_raw"][:2] == ((2, 2) if again else (4, 2))
    after = {row.row_id: row for row in spark.table(qualified(raw, "orders_raw")).collect()}
    assert {i: row.customer_id for i, row in after.items()} == {
        1: "ERASED", 2: "ERASED", 3: None, 4: "VT-000000058", 5: "ERASED", 6: " "}
    assert all(row.asDict() | {"customer_id": 0} == before[i].asDict() | {"customer_id": 0} for i, row in after.items())
    assert reports.profit_by_year_category(spark.table(qualified(sales, "profit_aggregate"))).collect() == profit
    built = jobs.build_sales_tables(spark, *[spark.table(qualified(raw, name)) for name in jobs.RAW_TABLES], CLOCK, check_keys=False)
    for name, table in built.by_name().items():
        assert jobs.same_rows(spark.table(qualified(sales, name)), table)


def test_nothing_is_replaced_where_profit_would_change(spark, stored):
    raw, sales = stored
    aggregate = qualified(sales, "profit_aggregate")
    wrong = spark.table(aggregate).withColumn("total_profit", (F.col("total_profit") + 1).cast("decimal(18,2)"))
    overwrite_table(spark.createDataFrame(wrong.collect(), wrong.schema), aggregate)
    requests = spark.createDataFrame([("KM-000000417",)], "customer_id string")
    with pytest.raises(GateError, match="profit per year and category"):
        erasure.erase_customers(spark, requests, raw, sales, CLOCK)
    assert spark.table(qualified(raw, "customers_raw")).count() == 4
    assert spark.table(qualified(raw, "orders_raw")).filter("customer_id = 'ERASED'").isEmpty()
