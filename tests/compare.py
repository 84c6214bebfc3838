"""Compare a Spark result with rows from DuckDB as multisets (or in order)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "customers_raw", "products_raw", "orders_raw", "order_currencies_raw", "exchange_rates_raw",
    "customer_workbooks", "product_csv_files", "order_json_files",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck, ordered: bool = False, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck)
    if ordered:
        if a == b:
            return ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"first order difference at {i}: spark={x} duckdb={y}"
        return f"lengths differ: spark={len(a)} duckdb={len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
