import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.dedupe import best_record
from salesmart.operators.gates import GateError
from salesmart.plans import model, reports
from tests import rows

CLOCK = dt.datetime(2018, 1, 1)


def reasons(spark, *overrides):
    checked = model.checked_orders(rows.orders(spark, *overrides))
    return [(r["row_id"], r["dq_error_reason"], r["is_valid"]) for r in checked.orderBy("row_id").collect()]


def test_default_order_is_valid(spark):
    r = model.checked_orders(rows.orders(spark)).first()
    assert r["order_date"] == dt.date(2016, 8, 28) and r["ship_date"] == dt.date(2016, 9, 2)
    assert r["order_year"] == 2016 and r["is_valid"] and r["dq_error_reason"] == ""


@pytest.mark.parametrize(
    "passes,fails,code",
    [
        ({"row_id": 0}, {"row_id": None}, "MISSING_ROW_ID"),
        ({"order_id": " x "}, {"order_id": ""}, "MISSING_ORDER_ID"),
        ({"order_date": "29/2/2016"}, {"order_date": "2016-08-28"}, "INVALID_ORDER_DATE"),
        ({"ship_date": "30/9/2016"}, {"ship_date": "31/9/2016"}, "INVALID_SHIP_DATE"),
        ({"ship_date": "28/8/2016"}, {"ship_date": "27/8/2016"}, "SHIP_DATE_BEFORE_ORDER_DATE"),
        ({"ship_mode": "freight"}, {"ship_mode": " "}, "MISSING_SHIP_MODE"),
        ({"customer_id": "q"}, {"customer_id": None}, "MISSING_CUSTOMER_ID"),
        ({"product_id": "q"}, {"product_id": "   "}, "MISSING_PRODUCT_ID"),
        ({"quantity": 1}, {"quantity": None}, "INVALID_QUANTITY"),
        ({"price": Decimal("0.01")}, {"price": Decimal("-250.00")}, "INVALID_PRICE"),
        ({"discount": Decimal("0.99")}, {"discount": Decimal("7.00")}, "INVALID_DISCOUNT"),
        ({"profit": Decimal("0.00")}, {"profit": None}, "MISSING_PROFIT"),
    ],
)
def test_each_rule(spark, passes, fails, code):
    (_, reason, valid), = reasons(spark, passes)
    assert reason == "" and valid
    (_, reason, valid), = reasons(spark, fails)
    assert reason == code and not valid


def test_rule_order_and_boundaries(spark):
    got = reasons(
        spark,
        {"row_id": 1, "quantity": 0, "price": Decimal("-1.00"), "discount": Decimal("1.50")},
        {"row_id": 2, "price": Decimal("0.00"), "discount": Decimal("1.00"), "ship_date": "1/2/2017",
         "profit": Decimal("-14.92")},
        {"row_id": 3, "discount": Decimal("0.00")},
    )
    assert got == [
        (1, "INVALID_QUANTITY|INVALID_PRICE|INVALID_DISCOUNT", False),
        (2, "", True),
        (3, "", True),
    ]


def test_every_copy_of_a_repeated_row_id_is_rejected(spark):
    got = reasons(spark, {"row_id": 7}, {"row_id": 7, "quantity": 0}, {"row_id": None}, {"row_id": None})
    assert sorted(g[1] for g in got) == sorted([
        "DUPLICATE_ROW_ID", "DUPLICATE_ROW_ID|INVALID_QUANTITY", "MISSING_ROW_ID", "MISSING_ROW_ID"])


def test_keys_are_standardized(spark):
    r = model.checked_orders(rows.orders(spark, {"customer_id": " km-000000417 ", "product_id": " off-pa-10000052 ",
                                                 "order_id": " ORDER-1 "})).first()
    assert (r["customer_id"], r["product_id"], r["order_id"]) == ("KM-000000417", "OFF-PA-10000052", "ORDER-1")


def test_split_is_disjoint_and_exhaustive(spark):
    raw = rows.orders(spark, {"row_id": 1}, {"row_id": 2, "quantity": 0}, {"row_id": 2}, {"row_id": 3})
    clean, quarantine = model.split_orders(model.checked_orders(raw), CLOCK)
    assert clean.count() + quarantine.count() == raw.count()
    assert sorted(r["row_id"] for r in clean.collect()) == [1, 3]
    assert {r["rejected_timestamp"] for r in quarantine.collect()} == {CLOCK}
    assert "is_valid" not in quarantine.columns and "dq_error_reason" not in clean.columns


def test_customer_best_record_and_counts(spark):
    raw = rows.customers(
        spark,
        {"customer_id": "km-000000417 ", "customer_name": None, "phone": None},
        {"customer_id": "KM-000000417"},
        {"customer_id": "VT-000000058", "customer_name": "Zoe"},
        {"customer_id": "VT-000000058", "customer_name": "123"},
        {"customer_id": None, "customer_name": "No Key"},
        {"customer_id": None, "customer_name": "Also No Key"},
    )
    dim = {r["customer_id"]: r for r in model.customer_dimension(raw).collect()}
    assert set(dim) == {"KM-000000417", "VT-000000058", None}
    assert dim["KM-000000417"]["customer_name"] == "Kaja Moreau" and dim["KM-000000417"]["source_record_count"] == 2
    assert dim["KM-000000417"]["email"] == "kaja.moreau@post.example" and dim["KM-000000417"]["customer_name_quality_flag"] == "VALID"
    # 'Unknown' sorts before 'Zoe' once both score the same.
    assert dim["VT-000000058"]["customer_name"] == "Unknown" and dim["VT-000000058"]["customer_name_quality_flag"] == "CLEANED"
    assert dim[None]["source_record_count"] == 2


def test_product_dimension(spark):
    raw = rows.products(
        spark,
        {"product_name": "Squared pad", "price_per_product": Decimal("8.1000")},
        {"product_id": " off-pa-10000052", "product_name": "Blank pad", "price_per_product": Decimal("6.2500"), "state": "Utah"},
        {"product_id": "TEC-CA-10000940", "category": "pens"},
        {"product_id": "TEC-CA-10000940", "category": "Pens", "sub_category": None},
        {"product_id": None},
        {"product_id": "  "},
    )
    dim = {r["product_id"]: r for r in model.product_dimension(raw).collect()}
    assert set(dim) == {"OFF-PA-10000052", "TEC-CA-10000940"}
    p1 = dim["OFF-PA-10000052"]
    assert p1["canonical_product_name"] == "Blank pad" and p1["source_record_count"] == 2
    assert p1["product_name_conflict_flag"] and not p1["category_conflict_flag"]
    assert p1["state_count"] == 2 and (p1["min_unit_price"], p1["max_unit_price"]) == (Decimal("6.25"), Decimal("8.1"))
    p2 = dim["TEC-CA-10000940"]
    assert p2["category"] == "Pens" and p2["category_conflict_flag"] and p2["sub_category_count"] == 1


def test_enrichment_keeps_every_line(spark):
    customers = model.customer_dimension(rows.customers(spark, {"customer_id": "KM-000000417"}))
    products = model.product_dimension(
        rows.products(spark, {"product_id": "OFF-PA-10000052", "product_name": "A"}, {"product_id": "OFF-PA-10000052", "product_name": "B"},
                      {"product_id": "TEC-HE-10000311", "category": None}))
    clean = model.orders_clean(model.checked_orders(rows.orders(
        spark, {"row_id": 1}, {"row_id": 2, "customer_id": "XX-999999999"}, {"row_id": 3, "product_id": "TEC-HE-19999999"},
        {"row_id": 4, "product_id": "TEC-HE-10000311"})))
    for broadcast in (False, True):
        out = {r["row_id"]: r for r in model.enriched_orders(clean, customers, products, broadcast, broadcast).collect()}
        assert len(out) == 4
        assert out[1]["customer_lookup_status"] == "MATCHED" and out[1]["product_lookup_status"] == "MATCHED"
        assert out[2]["customer_name"] == "Unknown" and out[2]["customer_lookup_status"] == "MISSING"
        assert out[3]["product_category"] == "Unknown" and out[3]["product_lookup_status"] == "MISSING"
        assert out[4]["product_category"] == "Unknown" and out[4]["product_lookup_status"] == "MISSING"


def test_aggregate_grain_and_reports(spark):
    enriched = spark.createDataFrame(
        [(71, 2014, "Technology", "Cables", "ZU-000000020", "Ines Okafor", Decimal("140.02")),
         (72, 2015, "Technology", "Cables", "ZU-000000020", "Ines Okafor", Decimal("-31.60")),
         (73, 2015, "Technology", "Cables", "ZU-000000020", "Ines Okafor", Decimal("0.07")),
         (74, 2015, "Office Supplies", "Paper", "BD-000000301", "Unknown", Decimal("-99.99")),
         (75, 2015, "Office Supplies", "Paper", "GH-000000777", "Unknown", Decimal("19.50"))],
        "row_id long, order_year int, product_category string, product_sub_category string, customer_id string, "
        "customer_name string, profit decimal(18,2)",
    )
    agg = {(r["order_year"], r["customer_id"]): r for r in model.profit_aggregate(enriched).collect()}
    assert len(agg) == 4
    merged = agg[(2015, "ZU-000000020")]
    assert merged["total_profit"] == Decimal("-31.53") and merged["order_line_count"] == 2
    by_year = [(r[0], r[1]) for r in reports.profit_by_year(model.profit_aggregate(enriched)).collect()]
    assert by_year == [(2014, Decimal("140.02")), (2015, Decimal("-112.02"))]
    by_customer = reports.profit_by_customer(model.profit_aggregate(enriched)).collect()
    assert [r["customer_id"] for r in by_customer] == ["ZU-000000020", "GH-000000777", "BD-000000301"]


def test_missing_columns_fail(spark):
    raw = rows.customers(spark).drop("customer_name", "country")
    with pytest.raises(GateError, match="Missing required columns: country, customer_name"):
        model.customer_dimension(raw)


def test_stored_counts_are_summed_with_the_best_record(spark):
    df = spark.createDataFrame([("a", 2, 5), ("a", 1, 3), (None, 1, 1)], "key string, score int, n long")
    out = best_record(df, "key", [F.col("score")], count_column="n")
    assert {(r.key, r.score, r.n) for r in out.collect()} == {("a", 1, 8), (None, 1, 1)}
