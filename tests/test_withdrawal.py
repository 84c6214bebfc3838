"""Taking a load back out of stored tables. All rows are made up for the test."""

import datetime as dt

import pytest

from salesmart.operators.gates import GateError
from salesmart.plans import duckdb_sql, jobs, recovery, withdrawal
from salesmart.sources.tables import SourceFolder, create_namespace, overwrite_table, qualified
from tests import rows
from tests.compare import diff, duck_rows

CLOCK = dt.datetime(2018, 1, 1)
FAULTY = {"pipeline_run_id": "run-2"}


def store(spark, customers, products, orders):
    raw, sales = jobs.fresh_namespace("raw"), jobs.fresh_namespace("sales")
    create_namespace(spark, raw)
    for name, df in zip(jobs.RAW_TABLES, (customers, products, orders)):
        overwrite_table(df, qualified(raw, name))
    jobs.transform_from_namespace(spark, raw, sales, CLOCK, check_keys=False)
    return raw, sales


def assert_built_from_rest(spark, raw, sales):
    tables = [spark.table(qualified(raw, name)) for name in jobs.RAW_TABLES]
    for name, table in jobs.build_sales_tables(spark, *tables, CLOCK, check_keys=False).by_name().items():
        assert jobs.same_rows(spark.table(qualified(sales, name)), table)


@pytest.fixture
def stored(spark):
    return store(
        spark, rows.customers(spark, {}, {"customer_id": "VT-000000058", **FAULTY}),
        rows.products(spark, {}, {"product_name": "Ruled pad, red", **FAULTY}),
        rows.orders(
            spark, {"row_id": 1}, {"row_id": 2}, {"row_id": 2, "quantity": 3, **FAULTY}, {"row_id": 3, **FAULTY},
            {"row_id": 4, "quantity": 0, **FAULTY}, {"row_id": 5}, {"row_id": 5}, {"row_id": 5, **FAULTY},
            {"row_id": 6, "quantity": 0}, {"row_id": 6, **FAULTY}, {"row_id": None, **FAULTY}, {"row_id": None}))


def test_load_goes_and_repeated_lines_return(spark, stored):
    raw, sales = stored
    out = withdrawal.withdraw_load(spark, raw, sales, CLOCK, "run-2")
    assert {(r.row_id, r.change) for r in out.collect()} == {(3, "WITHDRAWN"), (2, "RESTORED")}
    for name in jobs.RAW_TABLES:
        assert spark.table(qualified(raw, name)).where("pipeline_run_id = 'run-2'").isEmpty()
    assert_built_from_rest(spark, raw, sales)
    assert withdrawal.withdraw_load(spark, raw, sales, CLOCK, "run-2").isEmpty()
    assert_built_from_rest(spark, raw, sales)


def test_stopped_withdrawal_can_be_started_again(spark, stored, monkeypatch):
    raw, sales = stored
    publish = jobs.publish

    def stop_before_raw_orders(session, tables, namespace):
        publish(session, {name: df for name, df in tables.items() if name != "orders_raw"}, namespace)
        if namespace == raw:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "publish", stop_before_raw_orders)
        with pytest.raises(InterruptedError):
            withdrawal.withdraw_load(spark, raw, sales, CLOCK, "run-2")
    assert withdrawal.withdraw_load(spark, raw, sales, CLOCK, "run-2").isEmpty()
    assert spark.table(qualified(raw, "orders_raw")).where("pipeline_run_id = 'run-2'").isEmpty()
    assert_built_from_rest(spark, raw, sales)


def test_recovered_lines_stop_a_withdrawal(spark):
    raw, sales = store(spark, rows.customers(spark), rows.products(spark), rows.orders(
        spark, {"row_id": 1}, {"row_id": 1}, {"row_id": 2, **FAULTY}))
    recovery.recover_repeated_lines(spark, sales)
    with pytest.raises(GateError, match="Withdrawal would change other lines"):
        withdrawal.withdraw_load(spark, raw, sales, CLOCK, "run-2")
    assert spark.table(qualified(raw, "orders_raw")).count() == 3
    assert spark.table(qualified(sales, "orders_clean")).count() == 2


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_largest_load_is_withdrawn(spark, request, folder):
    folder = request.getfixturevalue(folder)
    source = SourceFolder(spark, folder)
    raw, sales = store(spark, source.customers, source.products, source.orders)
    out = withdrawal.withdraw_load(spark, raw, sales, CLOCK)
    assert not diff(out.collect(), duck_rows(folder, duckdb_sql.WITHDRAWN_LINES_SQL)[1])


def test_empty_tables_have_no_load(spark):
    empty = [df.limit(0) for df in (rows.customers(spark), rows.products(spark), rows.orders(spark))]
    assert withdrawal.withdraw_load(spark, *store(spark, *empty), CLOCK).isEmpty()
