"""Fixed source schemas of the three extracts and their required columns.

Delivered files carry the source's own headers; the raw layer stores them
under lower-case names with underscores, followed by three lineage columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source headers of the customer workbook, in column order A to K.
CUSTOMER_HEADERS = (
    "Customer ID", "Customer Name", "email", "phone", "address", "Segment",
    "Country", "City", "State", "Postal Code", "Region",
)
# Source headers of the product CSV files, in field order.
PRODUCT_HEADERS = ("Product ID", "Category", "Sub-Category", "Product Name", "State", "Price per product")
# Keys of the order JSON objects.
ORDER_HEADERS = (
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Product ID", "Quantity", "Price", "Discount", "Profit",
)

LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp", "pipeline_run_id")


def raw_name(header: str) -> str:
    """Raw-layer column name of a source header: lower case, '_' for ' ' and '-'."""
    return header.lower().replace(" ", "_").replace("-", "_")


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_SCHEMA = _struct([(raw_name(h), T.StringType()) for h in CUSTOMER_HEADERS])
PRODUCT_SCHEMA = _struct(
    [(raw_name(h), T.StringType()) for h in PRODUCT_HEADERS[:-1]] + [("price_per_product", T.DecimalType(18, 4))]
)
ORDER_SCHEMA = _struct(
    [
        ("row_id", T.LongType()),
        ("order_id", T.StringType()),
        ("order_date", T.StringType()),
        ("ship_date", T.StringType()),
        ("ship_mode", T.StringType()),
        ("customer_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("price", T.DecimalType(18, 2)),
        ("discount", T.DecimalType(5, 2)),
        ("profit", T.DecimalType(18, 2)),
    ]
)
LINEAGE_SCHEMA = _struct(
    [("source_file", T.StringType()), ("ingestion_timestamp", T.TimestampType()), ("pipeline_run_id", T.StringType())]
)

# Columns each cleaning step needs; the others it reads are optional and
# taken as NULL when absent.
CUSTOMER_REQUIRED = ("customer_id", "customer_name", "email", "phone", "country", "postal_code")
PRODUCT_REQUIRED = ("product_id", "category", "sub_category", "product_name", "price_per_product")
ORDER_REQUIRED = tuple(f.name for f in ORDER_SCHEMA.fields)

RAW_TABLES = ("customers_raw", "products_raw", "orders_raw")
REQUIRED_BY_TABLE = {
    "customers_raw": CUSTOMER_REQUIRED,
    "products_raw": PRODUCT_REQUIRED,
    "orders_raw": ORDER_REQUIRED,
}
