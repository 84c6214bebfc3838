import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.config import Stager, scratch_path
from salesmart.operators.gates import GateError
from salesmart.plans import jobs, model
from salesmart.sources.tables import SourceFolder, qualified
from tests import rows

CLOCK = dt.datetime(2018, 1, 1)


def raw(spark, folder):
    s = SourceFolder(spark, folder)
    return s.customers, s.products, s.orders


def test_transform_rerun_is_identical(spark, sf_small):
    c, p, o = raw(spark, sf_small)
    out = {r["table_name"]: r for r in jobs.rerun_identical(spark, c, p, o, jobs.fresh_namespace(), CLOCK).collect()}
    assert set(out) == set(jobs.SALES_TABLES)
    assert all(r["identical"] and r["rows_first"] == r["rows_second"] for r in out.values())
    assert out["orders_clean"]["rows_first"] + out["orders_quarantine"]["rows_first"] == o.count()


def test_failed_gate_writes_nothing(spark, sf_small):
    c, p, o = raw(spark, sf_small)
    ns = jobs.fresh_namespace()
    jobs.transform_job(spark, c, p, o, ns, CLOCK)
    before = {t: spark.table(qualified(ns, t)).count() for t in jobs.SALES_TABLES}
    # A customer row without an ID, made up for the test.
    broken = c.unionByName(c.limit(1).withColumn("customer_id", F.lit(None).cast("string")))
    with pytest.raises(GateError, match="^Null value found in key: customer_id$"):
        jobs.transform_job(spark, broken, p, o.limit(10), ns, dt.datetime(2019, 1, 1))
    assert {t: spark.table(qualified(ns, t)).count() for t in jobs.SALES_TABLES} == before
    stamps = spark.table(qualified(ns, "orders_quarantine")).select("rejected_timestamp").distinct().collect()
    assert [r[0] for r in stamps] == [CLOCK]


def test_a_stopped_transform_completes_when_run_again(spark, sf_small):
    sources = raw(spark, sf_small)
    whole, ns = jobs.fresh_namespace("whole"), jobs.fresh_namespace("stopped")
    jobs.transform_job(spark, *sources, whole, CLOCK)
    jobs.transform_job(spark, *sources, ns, dt.datetime(2019, 1, 1))

    class Stop(Exception):
        pass

    for tables in range(1, 6):
        written = []

        def stop(name):
            written.append(name)
            if len(written) == tables:
                raise Stop

        with pytest.raises(Stop):
            jobs.transform_job(spark, *sources, ns, CLOCK, on_table_written=stop)
        jobs.transform_job(spark, *sources, ns, CLOCK)
        for name in jobs.SALES_TABLES:
            assert jobs.same_rows(spark.table(qualified(ns, name)), spark.table(qualified(whole, name)))


def test_transform_stages_each_line_once_and_cleans_up(spark, sf_small, monkeypatch):
    staged, discarded = [], []
    stage, discard = Stager.stage, Stager.discard
    monkeypatch.setattr(Stager, "stage", lambda self, df, name: staged.append(name) or stage(self, df, name))
    monkeypatch.setattr(Stager, "discard", lambda self, *names: discarded.append(self.root) or discard(self, *names))
    jobs.transform_job(spark, *raw(spark, sf_small), jobs.fresh_namespace(), CLOCK)
    assert sorted(staged) == ["checked_orders", "customers_enriched", "products_enriched", "profit_aggregate", "repeated_row_id"]
    assert len(discarded) == 1 and not os.path.exists(discarded[0].removeprefix("file:"))


def test_report_job_and_reconciliation(spark, sf_small):
    c, p, o = raw(spark, sf_small)
    ns = jobs.fresh_namespace()
    jobs.transform_job(spark, c, p, o, ns, CLOCK)
    rep = jobs.report_job(spark, qualified(ns, "profit_aggregate"))
    totals = rep.groupBy("report").agg(F.sum("total_profit").alias("t")).collect()
    agg_total = spark.table(qualified(ns, "profit_aggregate")).agg(F.sum("total_profit")).first()[0]
    assert len(totals) == 4 and all(r["t"] == agg_total for r in totals)
    checks = jobs.layer_reconciliation_query(spark, sf_small).collect()
    assert len(checks) == 9 and all(r["passed"] for r in checks)


def test_partitioned_write_prunes_years(spark, sf_small):
    c, p, o = raw(spark, sf_small)
    enriched = model.enriched_orders(model.orders_clean(model.checked_orders(o)), model.customer_dimension(c),
                                     model.product_dimension(p))
    path = scratch_path(spark, "by-year-test")
    jobs.write_by_year(enriched, path)
    back = jobs.read_by_year(spark, path, enriched.schema)
    assert back.exceptAll(enriched).isEmpty() and enriched.exceptAll(back).isEmpty()
    one = back.where(F.col("order_year") == 2016)
    assert one.count() == enriched.where(F.col("order_year") == 2016).count()
    assert "PartitionFilters: [isnotnull(order_year" in one._jdf.queryExecution().executedPlan().toString()


def _loads(spark):
    """Three loads made up for the test; keys 2 and 5 are reused later."""
    t = [dt.datetime(2017, m, 2) for m in (3, 4, 5)]
    l0 = spark.createDataFrame(rows._rows(rows.ORDER_DEFAULT, [
        {"row_id": 1}, {"row_id": 2, "customer_id": "VT-000000058"}, {"row_id": 3, "quantity": 0}, {"row_id": None},
        {"row_id": 5, "profit": Decimal("-3.00")}], rows.ORDER_TABLE_SCHEMA, t[0]), rows.ORDER_TABLE_SCHEMA)
    l1 = spark.createDataFrame(rows._rows(rows.ORDER_DEFAULT, [
        {"row_id": 2, "order_id": "later"}, {"row_id": 4}, {"row_id": 3}], rows.ORDER_TABLE_SCHEMA, t[1]),
        rows.ORDER_TABLE_SCHEMA)
    l2 = spark.createDataFrame(rows._rows(rows.ORDER_DEFAULT, [
        {"row_id": 2}, {"row_id": 5}, {"row_id": 6}, {"row_id": 6}], rows.ORDER_TABLE_SCHEMA, t[2]),
        rows.ORDER_TABLE_SCHEMA)
    return [l0, l1, l2]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
