"""Erase the personal data of customers from raw and sales tables, keeping every sale."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.operators import gates
from salesmart.operators.lookup import BROADCAST_BYTES, fits_broadcast
from salesmart.plans import jobs, reports
from salesmart.sources.tables import qualified

ERASED = "ERASED"
TABLES = ("customers_raw", "orders_raw", "customers_enriched", "orders_clean", "orders_quarantine", "order_enriched",
          "profit_aggregate")
#: Tables in which no line may be lost.
LINE_TABLES = ("orders_raw", "orders_clean", "orders_quarantine", "order_enriched")


def person(customer_id: Column | str) -> Column:
    """Whom an ID names, however it was typed: without spaces, tabs and no-break spaces around it, in capitals."""
    return F.upper(F.trim(F.col(customer_id) if isinstance(customer_id, str) else customer_id, F.lit(" \t\u00a0")))


def _counts(tables: dict[str, DataFrame], persons: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows of each table, and those of the persons."""
    parts = [df.select(F.lit(name).alias("name"), person("customer_id").alias("person")) for name, df in tables.items()]
    rows = reduce(DataFrame.union, parts).groupBy("name", "person").count()
    marked = rows.join(persons.withColumn("asked", F.lit(True)), "person", "left")
    found = marked.groupBy("name").agg(F.sum("count"), F.sum(F.when(F.col("asked"), F.col("count")).otherwise(0))).collect()
    return dict.fromkeys(tables, (0, 0)) | {name: (rows, asked) for name, rows, asked in found}


def erase_customers(
    spark: SparkSession, requests: DataFrame, raw_namespace: str, namespace: str, clock: dt.datetime
) -> DataFrame:
    """Erase the persons whose ``customer_id`` stands in ``requests``.

    Their rows leave ``customers_raw``; in ``orders_raw`` their ID becomes 'ERASED' and all else stays. The sales tables
    are built anew from these. Before the first table is replaced, the run checks that no requested person is
    left, that no order line was lost or changed between clean and rejected, and that profit per year and category is
    unchanged; otherwise it raises ``GateError`` and every table stays. Run it again after a stop: what is erased
    already stays erased. NULL and blank IDs name nobody.

    Returns table_name, rows_before, rows_after and rows_left (of requested persons, always 0).
    """
    stages = Stager(spark, "erasure")
    try:
        persons = stages.stage(requests.select(person("customer_id").alias("person")).filter("person != ''").distinct(), "persons")
        asked = F.broadcast(persons) if fits_broadcast(persons, BROADCAST_BYTES) else persons
        raw = {name: spark.table(qualified(raw_namespace, name)) for name in jobs.RAW_TABLES}
        old = {name: spark.table(qualified(namespace, name)) for name in jobs.SALES_TABLES}
        named = {name: raw[name].withColumn("person", person("customer_id")) for name in ("customers_raw", "orders_raw")}
        new_id = F.when(F.col("_asked"), ERASED).otherwise(F.col("customer_id"))
        new_raw = {
            "customers_raw": named["customers_raw"].join(asked, "person", "left_anti"),
            "orders_raw": named["orders_raw"].join(asked.withColumn("_asked", F.lit(True)), "person", "left").withColumn("customer_id", new_id),
        }
        new_raw = {name: stages.stage(df.select(*raw[name].columns), name) for name, df in new_raw.items()}
        built = jobs.build_sales_tables(
            spark, new_raw["customers_raw"], raw["products_raw"], new_raw["orders_raw"], clock, stages, check_keys=False).by_name()
        before, after = _counts({n: (raw | old)[n] for n in TABLES}, asked), _counts({n: (new_raw | built)[n] for n in TABLES}, asked)
        check_erasure(before, after)
        profits = [reports.profit_by_year_category(tables["profit_aggregate"]) for tables in (old, built)]
        if not jobs.unequal_rows(*profits).isEmpty():
            raise gates.GateError("Erasure would change profit per year and category")
        jobs.publish(spark, new_raw, raw_namespace)
        jobs.publish(spark, built, namespace)
    finally:
        stages.discard()
    return spark.createDataFrame(
        [(name, before[name][0], *after[name]) for name in TABLES],
        "table_name string, rows_before bigint, rows_after bigint, rows_left bigint")


def check_erasure(before: dict[str, tuple[int, int]], after: dict[str, tuple[int, int]]) -> None:
    left = [name for name, (_, rows) in after.items() if rows]
    moved = [name for name in LINE_TABLES if before[name][0] != after[name][0]]
    if left or moved:
        raise gates.GateError(f"Erasure would leave persons in: {', '.join(left) or '-'}; change the lines of: {', '.join(moved) or '-'}")
