import pytest
from pyspark.sql import functions as F

from salesmart.plans import duckdb_sql, jobs, model, recovery
from salesmart.sources.tables import SourceFolder, qualified
from tests import rows
from tests.compare import diff, duck_rows


def assert_tables_agree(spark, ns, order_lines):
    """Clean and rejected lines together are all lines, and the tables built from the clean ones follow them."""
    new = {name: spark.table(qualified(ns, name)) for name in jobs.SALES_TABLES}
    clean = new["orders_clean"]
    assert clean.count() + new["orders_quarantine"].count() == order_lines
    enriched = model.enriched_orders(clean, new["customers_enriched"], new["products_enriched"])
    assert jobs.same_rows(new["order_enriched"], enriched)
    assert jobs.same_rows(new["profit_aggregate"], model.profit_aggregate(enriched))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lines_are_repaired_from_their_order(spark, request, folder):
    folder = request.getfixturevalue(folder)
    source, ns = SourceFolder(spark, folder), jobs.fresh_namespace()
    jobs.transform_job(
        spark, source.customers, source.products, source.orders, ns, jobs.DEFAULT_CLOCK, check_keys=False)
    repaired = recovery.repair_lines_from_order(spark, ns)
    assert not repaired.isEmpty()
    assert not diff(repaired.collect(), duck_rows(folder, duckdb_sql.REPAIRED_LINES_SQL)[1])
    assert_tables_agree(spark, ns, source.orders.count())
    moved = repaired.join(spark.table(qualified(ns, "orders_quarantine")), "row_id", "left_semi")
    assert moved.isEmpty() and recovery.repair_lines_from_order(spark, ns).count() <= repaired.count()


def test_repairs_need_one_value_and_dates_in_order(spark):
    clean = model.orders_clean(model.checked_orders(rows.orders(
        spark, {"row_id": 1, "order_id": "A"}, {"row_id": 2, "order_id": "A", "ship_mode": "Express"},
        {"row_id": 3, "order_id": "B"})))
    asking = model.orders_quarantine(model.checked_orders(rows.orders(
        spark,
        {"row_id": 11, "order_id": "A", "order_date": "n/a", "customer_id": " "},
        {"row_id": 12, "order_id": "A", "ship_mode": None},
        {"row_id": 13, "order_id": "B", "ship_mode": None, "ship_date": None},
        {"row_id": 14, "order_id": "B", "ship_mode": None, "quantity": 0},
        {"row_id": 15, "order_id": "B", "order_date": None, "ship_date": "1/1/2016"},
        {"row_id": 16, "order_id": "C", "ship_mode": None},
        {"row_id": 17, "order_id": None, "ship_mode": None},
    )), jobs.DEFAULT_CLOCK)
    out = {r.row_id: r for r in recovery.repaired_lines(asking, clean).collect()}
    assert {i: r.repaired_columns for i, r in out.items()} == {11: "order_date, customer_id", 13: "ship_date, ship_mode"}
    assert (out[11].order_year, out[11].customer_id, out[13].ship_mode) == (2016, "KM-000000417", "Freight")


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_one_copy_of_each_agreeing_line_is_recovered(spark, request, folder):
    folder = request.getfixturevalue(folder)
    source, ns = SourceFolder(spark, folder), jobs.fresh_namespace()
    jobs.transform_job(
        spark, source.customers, source.products, source.orders, ns, jobs.DEFAULT_CLOCK, check_keys=False)
    recovered = recovery.recover_repeated_lines(spark, ns)
    assert not diff(recovered.collect(), duck_rows(folder, duckdb_sql.RECOVERED_LINES_SQL)[1])

    assert_tables_agree(spark, ns, source.orders.count())
    left = spark.table(qualified(ns, "orders_quarantine")).groupBy("row_id").count().join(recovered, "row_id", "right")
    assert left.where(F.coalesce("count", F.lit(0)) != F.col("copies") - 1).isEmpty()


def test_lines_that_differ_or_break_other_rules_stay_rejected(spark):
    line = {c: None for c in model.ORDER_COLUMNS}
    lines = [
        (1, "A", "DUPLICATE_ROW_ID"), (1, "A", "DUPLICATE_ROW_ID"), (1, "A", "DUPLICATE_ROW_ID"),
        (2, "A", "DUPLICATE_ROW_ID"), (2, "A", "DUPLICATE_ROW_ID"), (2, "B", "DUPLICATE_ROW_ID"),
        (3, None, "DUPLICATE_ROW_ID, MISSING_ORDER_ID"), (3, None, "DUPLICATE_ROW_ID, MISSING_ORDER_ID"),
        (4, None, "MISSING_ORDER_ID"), (None, "A", "MISSING_ROW_ID"),
    ]
    rejected = spark.createDataFrame(lines, "row_id long, order_id string, dq_error_reason string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in line if c not in ("row_id", "order_id")])
    out = recovery.recovered_lines(rejected).collect()
    assert [(row.row_id, row.order_id, row.copies) for row in out] == [(1, "A", 3)]
