"""Physical plan checks: pushdown, pruning, no Python in the hot path."""

from contextlib import contextmanager

import pytest

from salesmart.operators.similar import near_strings
from salesmart.plans import jobs
from salesmart.plans.queries import SalesModel
from salesmart.plans import reports
from tests import rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_sales_tables(spark, sf_small):
    m = SalesModel(spark, sf_small)
    for df in (m.customers, m.products, m.checked, m.enriched, m.aggregate, reports.profit_by_year(m.aggregate)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_orders_scan_reads_only_needed_columns(spark, sf_small):
    m = SalesModel(spark, sf_small)
    text = plan_text(reports.profit_by_year(m.aggregate))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "orders_raw" in ln]
    assert scan and all("source_file" not in ln and "pipeline_run_id" not in ln for ln in scan)


def test_repeated_keys_are_aggregated_not_windowed(spark, sf_small):
    text = plan_text(SalesModel(spark, sf_small).checked)
    assert "Window" not in text


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    df = reports.top_customers_by_year(SalesModel(spark, sf_small).aggregate)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


@contextmanager
def configured(spark, settings):
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def static_plans(spark, broadcast_bytes):
    """Plans as first made, with joins broadcast up to this size."""
    return configured(
        spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)})


def test_stored_repeated_keys_leave_the_order_lines_in_place(spark, sf_small):
    """The threshold lies between the size of the repeated keys and that of all keys."""
    with static_plans(spark, 20000):
        text = plan_text(SalesModel(spark, sf_small).checked)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_only_sums_reach_the_lookups(spark, sf_small):
    with static_plans(spark, -1):
        text = plan_text(SalesModel(spark, sf_small).aggregate)
    # Lower steps of a plan are printed later: a sum by year lies below both lookups.
    summed = text.rindex("HashAggregate(keys=[order_year")
    assert text.rindex("SortMergeJoin [customer_id") < summed
    assert text.rindex("SortMergeJoin [product_id") < summed


def test_keys_of_near_strings_are_never_broadcast(spark):
    """Two short lists look small enough to broadcast, but each string has over a hundred keys."""
    words = spark.createDataFrame([("KIT-CO-10000001",), ("KIT-CO-10000012",)], "word string")
    text = plan_text(near_strings(words, words, "word"))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_keys_of_names_under_one_contact_are_never_broadcast(spark):
    """Accounts invented for the test."""
    names = spark.createDataFrame([("phone:1", "jo brandt"), ("phone:1", "jo brand")], "contact string, name string")
    text = plan_text(near_strings(names, names, "name", ["contact"]))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


@pytest.fixture(scope="module")
def one_large_customer(spark, tmp_path_factory):
    """Extracts made up for the test: one customer has 4000 of 4400 lines, each of another product."""
    folder = str(tmp_path_factory.mktemp("large-customer"))
    ids = [f"KM-{i:09}" for i in range(400)]
    lines = [{"row_id": i, "customer_id": ids[max(0, i - 4000)], "product_id": f"OFF-PA-{i:08}"} for i in range(4400)]
    rows.orders(spark, *lines).repartition(4).write.parquet(f"{folder}/orders_raw.parquet")
    rows.customers(spark, *[{"customer_id": i} for i in ids]).write.parquet(f"{folder}/customers_raw.parquet")
    rows.products(spark).write.parquet(f"{folder}/products_raw.parquet")
    return folder


#: Small tables are joined and split as large ones are.
SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("table", ["enriched", "aggregate"])
def test_lines_of_a_large_customer_are_split_over_tasks(spark, one_large_customer, table):
    with configured(spark, SPLIT_EARLY):
        df = getattr(SalesModel(spark, one_large_customer, broadcast_bytes=0), table)
        df.collect()
        assert "skew=true" in plan_text(df)


def test_comparing_tables_shuffles_each_row_once(spark):
    a, b = (spark.createDataFrame(r, "k int, v string") for r in ([(1, "x"), (1, "x"), (2, None)], [(1, "x"), (2, None), (2, None)]))
    with static_plans(spark, -1):
        assert plan_text(jobs.unequal_rows(a, b)).count("Exchange") == 1
    assert sorted(map(tuple, jobs.unequal_rows(a, b).collect())) == [(1, "x"), (2, None)]
    assert jobs.same_rows(a, a) and not jobs.same_rows(a, b)


def test_fingerprints_tell_tables_apart(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string")

    one = table(("x", None), ("x", None), (None, "y"))
    assert jobs.same_rows(one, table((None, "y"), ("x", None), ("x", None)))
    for other in (table(("x", None), (None, "y"), (None, "y")), table((None, "x"), (None, "x"), (None, "y")),
                  table(("x", None), (None, "y")), one.withColumnRenamed("b", "c")):
        assert not jobs.same_rows(one, other)
    assert jobs.same_rows(one.limit(0), one.limit(0)) and not jobs.same_rows(one, one.limit(0))
