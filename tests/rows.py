"""Small raw tables built by the tests, from invented customers, products and orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.sources.schemas import LINEAGE_SCHEMA, ORDER_SCHEMA
from pyspark.sql import types as T

LOADED = dt.datetime(2016, 9, 5, 4, 30, 0)

CUSTOMER_DEFAULT = {
    "customer_id": "KM-000000417", "customer_name": "Kaja Moreau", "email": "Kaja.Moreau@post.example",
    "phone": "(020) 7946-0018 x4", "address": "Dyehouse Lane 88, Unit C", "segment": "Small Office",
    "country": "Canada", "city": "Halifax", "state": "Nova Scotia", "postal_code": "04417", "region": "Atlantic",
}
PRODUCT_DEFAULT = {
    "product_id": "OFF-PA-10000052", "category": "Office Supplies", "sub_category": "Paper",
    "product_name": 'Ruled pad, 8.5" x 11", grey', "state": "Ohio", "price_per_product": Decimal("7.3500"),
}
ORDER_DEFAULT = {
    "row_id": 1, "order_id": "US-2016-7301144", "order_date": "28/8/2016", "ship_date": "2/9/2016",
    "ship_mode": "Freight", "customer_id": "KM-000000417", "product_id": "OFF-PA-10000052", "quantity": 12,
    "price": Decimal("83.79"), "discount": Decimal("0.05"), "profit": Decimal("-6.41"),
}

CUSTOMER_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in CUSTOMER_DEFAULT] + LINEAGE_SCHEMA.fields)
PRODUCT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in list(PRODUCT_DEFAULT)[:-1]]
    + [T.StructField("price_per_product", T.DecimalType(18, 4))]
    + LINEAGE_SCHEMA.fields
)
ORDER_TABLE_SCHEMA = T.StructType(ORDER_SCHEMA.fields + LINEAGE_SCHEMA.fields)


def _rows(default, overrides, schema, loaded=LOADED):
    out = []
    for o in overrides:
        r = {**default, **o}
        r.setdefault("source_file", "made-up/file")
        r.setdefault("ingestion_timestamp", loaded)
        r.setdefault("pipeline_run_id", "run-1")
        out.append(tuple(r[f.name] for f in schema.fields))
    return out


def customers(spark, *overrides):
    return spark.createDataFrame(_rows(CUSTOMER_DEFAULT, overrides or [{}], CUSTOMER_SCHEMA), CUSTOMER_SCHEMA)


def products(spark, *overrides):
    return spark.createDataFrame(_rows(PRODUCT_DEFAULT, overrides or [{}], PRODUCT_SCHEMA), PRODUCT_SCHEMA)


def orders(spark, *overrides):
    return spark.createDataFrame(_rows(ORDER_DEFAULT, overrides or [{}], ORDER_TABLE_SCHEMA), ORDER_TABLE_SCHEMA)
