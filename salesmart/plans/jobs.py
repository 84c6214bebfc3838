"""Jobs: load delivered files, transform raw tables into sales tables, report.

Jobs are the only place that runs actions. The transform stages each layer
once, runs every gate before the first table write, then replaces the six
sales tables; a failed gate raises its message and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager, new_token
from salesmart.operators import gates
from salesmart.operators.lookup import BROADCAST_BYTES, fits_broadcast
from salesmart.plans import model, reports
from salesmart.sources import files as source_files
from salesmart.sources.schemas import REQUIRED_BY_TABLE
from salesmart.sources.tables import SourceFolder, create_namespace, overwrite_table, qualified

SALES_TABLES = (
    "customers_enriched",
    "products_enriched",
    "orders_clean",
    "orders_quarantine",
    "order_enriched",
    "profit_aggregate",
)
RAW_TABLES = ("customers_raw", "products_raw", "orders_raw")


class HeaderError(gates.GateError):
    """Delivered files lack expected columns, or have them out of place; ``files`` names them."""

    def __init__(self, files: list[str]):
        super().__init__(f"columns missing or out of place in: {', '.join(files)}")
        self.files = files


@dataclass
class SalesTables:
    customers: DataFrame
    products: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    enriched: DataFrame
    aggregate: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(SALES_TABLES, (self.customers, self.products, self.clean,
                                       self.quarantine, self.enriched, self.aggregate)))


def enforce_all(*gate_frames: DataFrame) -> None:
    """Evaluate several gates in one job and raise the first failure."""
    parts = [g.select(F.monotonically_increasing_id().alias("_i"), "passed", "message") for g in gate_frames]
    tagged = [p.withColumn("_g", F.lit(i)) for i, p in enumerate(parts)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    for row in union.orderBy("_g", "_i").collect():
        if not row["passed"]:
            raise gates.GateError(row["message"])


def build_sales_tables(
    spark: SparkSession,
    customers_raw: DataFrame,
    products_raw: DataFrame,
    orders_raw: DataFrame,
    clock: dt.datetime,
    stager: Stager | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    check_keys: bool = True,
) -> SalesTables:
    """Build and gate the six sales tables. Raises on a failed gate.

    Order lines are staged once, checked; the clean, rejected and enriched lines are views of them. Profit is
    summed per customer and product before the lookups. These sums hold every line that the lookups lose
    or multiply, so the gates on them hold for the enriched lines too, which are only joined when written.

    Without ``check_keys`` a dimension row with a NULL key is kept; no order line matches it.
    """
    stager = stager or Stager(spark, "transform")
    for name, df in zip(RAW_TABLES, (customers_raw, products_raw, orders_raw)):
        gates.check_required_columns(df, REQUIRED_BY_TABLE[name])

    customers = stager.stage(model.customer_dimension(customers_raw), "customers_enriched")
    products = stager.stage(model.product_dimension(products_raw), "products_enriched")
    if check_keys:
        enforce_all(
            gates.unique_key_gate(customers, "customer_id", "customers_enriched"),
            gates.unique_key_gate(products, "product_id", "products_enriched"),
        )

    checked = stager.stage(model.checked_orders(orders_raw, stager=stager), "checked_orders")
    clean, quarantine = model.split_orders(checked, clock)
    enriched = model.enriched_orders(
        clean,
        customers,
        products,
        broadcast_customers=fits_broadcast(customers.select(*model.CUSTOMER_LOOKUP), broadcast_bytes),
        broadcast_products=fits_broadcast(products.select(*model.PRODUCT_LOOKUP), broadcast_bytes),
    )
    aggregate = stager.stage(model.profit_aggregate_from_lines(clean, customers, products), "profit_aggregate")
    enforce_all(gates.row_count_gate(clean, aggregate, "order_line_count"), gates.total_gate(clean, aggregate))
    return SalesTables(customers, products, clean, quarantine, enriched, aggregate)


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    namespace: str,
    storage_format: str = "parquet",
    on_table_written: Callable[[str], None] | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Overwrite each table in ``namespace``; returns (table_name, row_count)."""
    counts = []
    for name, df in tables.items():
        obs = Observation(f"rows_{name}_{new_token()}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        overwrite_table(observed, qualified(namespace, name), storage_format, (partition_by or {}).get(name))
        counts.append((name, int(obs.get["rows"])))
        if on_table_written is not None:
            on_table_written(name)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def transform_job(
    spark: SparkSession,
    customers_raw: DataFrame,
    products_raw: DataFrame,
    orders_raw: DataFrame,
    namespace: str,
    clock: dt.datetime,
    storage_format: str = "parquet",
    on_table_written: Callable[[str], None] | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Clean, validate, enrich and aggregate into the six sales tables.

    All gates pass before the first write; the six tables are then replaced
    and their row counts returned. Staged layers are deleted once the tables hold their rows.
    """
    create_namespace(spark, namespace)
    stager = Stager(spark, "transform")
    try:
        tables = build_sales_tables(spark, customers_raw, products_raw, orders_raw, clock, stager, check_keys=check_keys)
        return publish(spark, tables.by_name(), namespace, storage_format, on_table_written)
    finally:
        stager.discard()


def transform_from_namespace(
    spark: SparkSession, raw_namespace: str, namespace: str, clock: dt.datetime, **kwargs
) -> DataFrame:
    """The transform over raw tables stored in ``raw_namespace``."""
    raw = [spark.table(qualified(raw_namespace, t)) for t in RAW_TABLES]
    return transform_job(spark, *raw, namespace=namespace, clock=clock, **kwargs)


def ingest_job(
    spark: SparkSession,
    workbooks: DataFrame,
    csv_files: DataFrame,
    json_files: DataFrame,
    namespace: str,
    run_id: str,
    load_time: dt.datetime,
    storage_format: str = "parquet",
    check_headers: bool = False,
) -> DataFrame:
    """Scan delivered files, stamp lineage and replace the three raw tables.

    With ``check_headers`` a file with a missing or moved column stops the load before any table is written;
    the ``HeaderError`` names every such file. Returns (table_name, row_count, run_id) for the three tables.
    """
    if check_headers:
        wrong = source_files.files_with_wrong_headers(workbooks, csv_files, json_files).collect()
        if wrong:
            raise HeaderError(sorted(row["file_name"] for row in wrong))
    create_namespace(spark, namespace)
    scans = {
        "customers_raw": source_files.scan_customer_workbooks(workbooks),
        "products_raw": source_files.scan_product_csv(csv_files),
        "orders_raw": source_files.scan_order_json(json_files),
    }
    stamped = {n: source_files.stamp_lineage(df, run_id, load_time) for n, df in scans.items()}
    counts = publish(spark, stamped, namespace, storage_format)
    return counts.withColumn("run_id", F.lit(run_id))


def landing_files(spark: SparkSession, landing_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``.xlsx``, ``.csv`` and ``.json`` files of a landing folder."""
    return tuple(source_files.read_delivered_files(spark, landing_root, end) for end in (".xlsx", ".csv", ".json"))


def ingest_landing(
    spark: SparkSession, landing_root: str, namespace: str, run_id: str, load_time: dt.datetime, **kwargs
) -> DataFrame:
    """The ingest over a landing folder: ``.xlsx``, ``.csv`` and ``.json`` files."""
    return ingest_job(spark, *landing_files(spark, landing_root), namespace, run_id, load_time, **kwargs)


def report_job(spark: SparkSession, aggregate_table: str) -> DataFrame:
    """The four profit reports over the stored aggregate, tagged by report."""
    return reports.tagged_reports(spark.table(aggregate_table))


def full_refresh(
    spark: SparkSession,
    workbooks: DataFrame,
    csv_files: DataFrame,
    json_files: DataFrame,
    raw_namespace: str,
    sales_namespace: str,
    run_id: str,
    load_time: dt.datetime,
    check_headers: bool = False,
) -> DataFrame:
    """Ingest, transform the raw tables just written, then run the reports.

    Takes delivered files as ``landing_files`` reads them and returns the row counts of the nine tables
    written. A failed gate raises its message; the raw tables are then written, the sales tables untouched.
    With ``check_headers`` a file with a missing or moved column stops the run before any table is written.
    """
    raw_counts = ingest_job(
        spark, workbooks, csv_files, json_files, raw_namespace, run_id, load_time, check_headers=check_headers).drop("run_id")
    sales_counts = transform_from_namespace(spark, raw_namespace, sales_namespace, load_time)
    report_job(spark, qualified(sales_namespace, "profit_aggregate")).count()
    return raw_counts.unionByName(sales_counts)


def unequal_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows that ``a`` and ``b`` hold unequally often; both are shuffled once."""
    surplus = "_surplus"
    both = a.withColumn(surplus, F.lit(1)).union(b.withColumn(surplus, F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum(surplus).alias(surplus)).where(F.col(surplus) != 0).drop(surplus)


def fingerprint(df: DataFrame) -> tuple:
    """Column names and types, the row count, and two sums over 64-bit hashes of every row.

    Tables with the same rows, in any order and each as often, have equal fingerprints; others differ but for a
    chance of about 1 in 2**128. Each task sends one partial sum, so no row is shuffled. Columns hold single values.
    """
    # The hash skips NULL values, so it also takes which ones are NULL.
    values = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(19,0)") for seed in (1, 2)]
    return (df.schema.simpleString(), *df.agg(F.count(F.lit(1)), *map(F.sum, hashes)).first())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality with equal column names and types, by ``fingerprint``."""
    return fingerprint(a) == fingerprint(b)


def rerun_identical(
    spark: SparkSession,
    customers_raw: DataFrame,
    products_raw: DataFrame,
    orders_raw: DataFrame,
    namespace: str,
    clock: dt.datetime,
) -> DataFrame:
    """Run the transform twice with the same arguments and compare each table.

    The first run's tables are fingerprinted before the second overwrites them.
    """
    first = transform_job(spark, customers_raw, products_raw, orders_raw, namespace, clock).collect()
    saved = {t: fingerprint(spark.table(qualified(namespace, t))) for t in SALES_TABLES}
    second = transform_job(spark, customers_raw, products_raw, orders_raw, namespace, clock).collect()
    rows_first = {r["table_name"]: r["row_count"] for r in first}
    rows_second = {r["table_name"]: r["row_count"] for r in second}
    out = [
        (t, rows_first[t], rows_second[t], saved[t] == fingerprint(spark.table(qualified(namespace, t))))
        for t in SALES_TABLES
    ]
    return spark.createDataFrame(out, "table_name string, rows_first bigint, rows_second bigint, identical boolean")


# ----------------------------------------------- queries over a source folder

# Clock used by the folder-level job queries.
DEFAULT_CLOCK = dt.datetime(2018, 1, 1, 0, 0, 0)


def fresh_namespace(prefix: str = "salesmart") -> str:
    return f"{prefix}_{new_token()}"


def _raw(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    s = SourceFolder(spark, source_dir)
    return [s.customers, s.products, s.orders]


def transform_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return transform_job(spark, *_raw(spark, source_dir), namespace=fresh_namespace(), clock=DEFAULT_CLOCK)


def report_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    ns = fresh_namespace()
    transform_job(spark, *_raw(spark, source_dir), namespace=ns, clock=DEFAULT_CLOCK)
    return report_job(spark, qualified(ns, "profit_aggregate"))


def rerun_identical_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return rerun_identical(spark, *_raw(spark, source_dir), namespace=fresh_namespace(), clock=DEFAULT_CLOCK)


def layer_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.plans.reconcile import layer_reconciliation

    c, p, o = _raw(spark, source_dir)
    stager = Stager(spark, "reconcile")
    tables = build_sales_tables(spark, c, p, o, DEFAULT_CLOCK, stager)
    tables.enriched = stager.stage(tables.enriched, "order_enriched")
    return layer_reconciliation(o, tables)


def overwrite_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write orders_raw to a named table twice, replacing it, and read it back."""
    ns = fresh_namespace()
    create_namespace(spark, ns)
    name = qualified(ns, "orders_raw_copy")
    orders = SourceFolder(spark, source_dir).orders
    overwrite_table(orders.select("row_id", F.lit("old").alias("note")), name)
    overwrite_table(orders, name)
    overwrite_table(orders, name)
    return spark.table(name)


def write_by_year(enriched: DataFrame, path: str) -> None:
    """Store lines in one folder per order_year, replacing earlier contents.

    Each task sorts its rows by year and writes one file per year it holds,
    so no task keeps many files open and no year funnels into one task.
    """
    (
        enriched.sortWithinPartitions("order_year")
        .write.mode("overwrite")
        .partitionBy("order_year")
        .parquet(path)
    )


def read_by_year(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder written by ``write_by_year``; with ``schema`` the columns
    come back in its order (a partition column is otherwise read last)."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partitioned_enriched_write(spark: SparkSession, source_dir: str) -> DataFrame:
    c, p, o = _raw(spark, source_dir)
    stager = Stager(spark, "by-year")
    clean = model.orders_clean(model.checked_orders(o, stager=stager))
    # Stored first: Spark splits a customer's many lines over tasks only if the join's other side is a plain scan.
    customers = stager.stage(model.customer_dimension(c).select(*model.CUSTOMER_LOOKUP), "customers")
    products = stager.stage(model.product_dimension(p).select(*model.PRODUCT_LOOKUP), "products")
    enriched = model.enriched_orders(
        clean, customers, products, fits_broadcast(customers, BROADCAST_BYTES), fits_broadcast(products, BROADCAST_BYTES))
    path = f"{stager.root}/order_enriched"
    write_by_year(enriched, path)
    back = read_by_year(spark, path, enriched.schema)
    return back.select(*model.ENRICHED_COLUMNS)
