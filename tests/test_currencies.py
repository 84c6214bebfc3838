"""Choice of currency and rate. Orders, billing records and rates are made up for the test."""

import datetime as dt
from decimal import Decimal

from salesmart.plans import currencies, model
from tests import rows

EARLY, LATE = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
BILLING = "order_id string, currency string, ingestion_timestamp timestamp"
RATES = "currency string, rate_date date, units_per_usd decimal(18,6), ingestion_timestamp timestamp"


def line(row_id, order_id, day, profit):
    return {"row_id": row_id, "order_id": order_id, "order_date": day, "ship_date": "1/1/2017", "profit": Decimal(profit)}


def test_latest_record_and_rate_hold(spark):
    clean = model.orders_clean(model.checked_orders(rows.orders(
        spark, line(1, "A", "4/1/2016", "1.00"), line(2, "A", "1/1/2016", "1.00"), line(3, "B", "9/9/2016", "-0.05"),
        line(4, "C", "9/9/2016", "2.00"), line(5, "D", "9/9/2016", "3.00"), line(6, "E", "9/9/2016", "4.00"))))
    billing = spark.createDataFrame([
        ("A ", "mxn", EARLY), ("A", " eur", LATE), ("A", "EUR", LATE), ("A", "GBP", LATE), ("A", None, dt.datetime(2017, 1, 1)),
        ("B", "CAD", EARLY), ("C", "usd", EARLY), ("D", " ", EARLY), ("E", "JPY", EARLY), (None, "EUR", EARLY)], BILLING)
    rates = spark.createDataFrame([
        ("EUR", dt.date(2016, 1, 2), Decimal("0.9"), EARLY), ("eur", dt.date(2016, 1, 2), Decimal("0.8"), LATE),
        ("EUR", dt.date(2016, 1, 2), Decimal("0.7"), LATE), ("EUR", dt.date(2016, 1, 5), Decimal("5"), EARLY),
        ("EUR", dt.date(2016, 1, 3), Decimal("0"), LATE), ("CAD", dt.date(2016, 1, 2), Decimal("1.3"), EARLY),
        ("USD", dt.date(2016, 1, 2), Decimal("7"), EARLY), ("JPY", dt.date(2016, 10, 1), Decimal("100"), EARLY)], RATES)
    out = {r.row_id: (r.currency, r.converted_profit) for r in currencies.convert_lines(clean, billing, rates).collect()}
    assert out == {
        1: ("EUR", Decimal("0.70")), 2: ("EUR", None), 3: ("CAD", Decimal("-0.07")), 4: ("USD", Decimal("2.00")),
        5: ("Unknown", None), 6: ("JPY", None)}
    report = currencies.profit_by_year_currency(spark, clean, billing.limit(0), rates.limit(0)).collect()
    assert [tuple(r) for r in report] == [(2016, "Unknown", 6, Decimal("10.95"), 0, Decimal("0.00"))]
