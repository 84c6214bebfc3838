"""Each query against its SQL statement, run by DuckDB on the same tables."""

import os

import pytest

from salesmart.plans import duckdb_sql as sql
from salesmart.plans import queries as q
from tests.compare import diff, duck_rows

CASES = {
    "standardize_keys": (q.standardize_keys, sql.STANDARDIZE_KEYS_SQL),
    "clean_customer_name": (q.clean_customer_name, sql.CLEAN_CUSTOMER_NAME_SQL),
    "clean_postal_code": (q.clean_postal_code_query, sql.CLEAN_POSTAL_CODE_SQL),
    "check_email": (q.check_email, sql.CHECK_EMAIL_SQL),
    "clean_phone": (q.clean_phone_query, sql.CLEAN_PHONE_SQL),
    "drop_blank_product_ids": (q.drop_blank_product_ids, sql.DROP_BLANK_PRODUCT_IDS_SQL),
    "parse_order_dates": (q.parse_order_dates, sql.PARSE_ORDER_DATES_SQL),
    "type_order_numbers": (q.type_order_numbers, sql.TYPE_ORDER_NUMBERS_SQL),
    "checked_orders": (q.checked_orders, sql.CHECKED_ORDERS_SQL),
    "orders_quarantine": (q.orders_quarantine, sql.ORDERS_QUARANTINE_SQL),
    "duplicate_row_ids": (q.duplicate_row_ids, sql.DUPLICATE_ROW_IDS_SQL),
    "best_customer_record": (q.best_customer_record, sql.BEST_CUSTOMER_RECORD_SQL),
    "customer_source_counts": (q.customer_source_counts, sql.CUSTOMER_SOURCE_COUNTS_SQL),
    "customer_dimension": (q.customer_dimension, sql.CUSTOMER_DIMENSION_SQL),
    "product_dimension": (q.product_dimension, sql.PRODUCT_DIMENSION_SQL),
    "enriched_orders": (q.enriched_orders, sql.ENRICHED_ORDERS_SQL),
    "lookup_broadcast": (q.lookup_broadcast, sql.ENRICHED_ORDERS_SQL),
    "profit_aggregate": (q.profit_aggregate, sql.PROFIT_AGGREGATE_SQL),
    "profit_by_year": (q.profit_by_year, sql.PROFIT_BY_YEAR_SQL),
    "profit_by_year_category": (q.profit_by_year_category, sql.PROFIT_BY_YEAR_CATEGORY_SQL),
    "profit_by_customer": (q.profit_by_customer, sql.PROFIT_BY_CUSTOMER_SQL),
    "profit_by_customer_year": (q.profit_by_customer_year, sql.PROFIT_BY_CUSTOMER_YEAR_SQL),
    "profit_by_year_from_orders": (q.profit_by_year_from_orders, sql.PROFIT_BY_YEAR_FROM_ORDERS_SQL),
    "top_customers_by_year": (q.top_customers_by_year, sql.TOP_CUSTOMERS_BY_YEAR_SQL),
    "gate_unique_keys": (q.gate_unique_keys, sql.GATE_UNIQUE_KEYS_SQL),
    "gate_row_count": (q.gate_row_count, sql.GATE_ROW_COUNT_SQL),
    "gate_profit_total": (q.gate_profit_total, sql.GATE_PROFIT_TOTAL_SQL),
    "quarantine_reason_counts": (q.quarantine_reason_counts, sql.QUARANTINE_REASON_COUNTS_SQL),
    "quarantine_code_counts": (q.quarantine_code_counts, sql.QUARANTINE_CODE_COUNTS_SQL),
    "source_profile": (q.source_profile, sql.SOURCE_PROFILE_SQL),
    "unmatched_product_ids": (q.unmatched_product_ids, sql.UNMATCHED_PRODUCT_IDS_SQL),
    "unmatched_customer_ids": (q.unmatched_customer_ids, sql.UNMATCHED_CUSTOMER_IDS_SQL),
    "customer_flag_counts": (q.customer_flag_counts, sql.CUSTOMER_FLAG_COUNTS_SQL),
    "product_conflict_list": (q.product_conflict_list, sql.PRODUCT_CONFLICT_LIST_SQL),
    "lookup_status_counts": (q.lookup_status_counts, sql.LOOKUP_STATUS_COUNTS_SQL),
    "loss_lines_by_year_category": (q.loss_lines_by_year_category, sql.LOSS_LINES_BY_YEAR_CATEGORY_SQL),
    "lineage_row_counts": (q.lineage_row_counts, sql.LINEAGE_ROW_COUNTS_SQL),
    "late_line_profit_by_load_month": (q.late_line_profit_by_load_month, sql.LATE_LINE_PROFIT_BY_LOAD_MONTH_SQL),
    "gate_composite_keys": (q.gate_composite_keys, sql.GATE_COMPOSITE_KEYS_SQL),
    "profit_restatements": (q.profit_restatements, sql.PROFIT_RESTATEMENTS_SQL),
    "suggest_product_ids": (q.suggest_product_ids, sql.SUGGEST_PRODUCT_IDS_SQL),
    "products_bought_together": (q.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "profit_by_year_currency": (q.profit_by_year_currency, sql.PROFIT_BY_YEAR_CURRENCY_SQL),
    "product_price_outliers": (q.product_price_outliers, sql.PRODUCT_PRICE_OUTLIERS_SQL),
}
ORDERED = {"profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_customer_year"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} is absent")
    build, statement = CASES[name]
    got = build(spark, path).collect()
    _, expected = duck_rows(path, statement)
    assert not diff(got, expected, ordered=name in ORDERED)


def test_reports_total_the_aggregate(spark, odd_dir):
    from pyspark.sql import functions as F

    from salesmart.plans.queries import SalesModel
    from salesmart.plans import reports

    agg = SalesModel(spark, odd_dir).aggregate.cache()
    total = agg.agg(F.sum("total_profit")).first()[0]
    for build in reports.REPORTS.values():
        assert build(agg).agg(F.sum("total_profit")).first()[0] == total
    agg.unpersist()


def test_approximate_counts(spark, odd_dir):
    exact = {r["product_id"]: r for r in q.product_conflicts(spark, odd_dir).collect()}
    approx = {r["product_id"]: r for r in q.approx_product_variant_counts(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        for c in ("product_name_count", "category_count", "sub_category_count", "state_count"):
            if e[c] <= 3:
                assert approx[k][c] == e[c]
            else:
                assert abs(approx[k][c] - e[c]) <= 0.05 * e[c]
    profile = {r["metric"]: r["value"] for r in q.source_profile(spark, odd_dir).collect()}
    for r in q.approx_source_profile(spark, odd_dir).collect():
        assert abs(r["estimate"] - profile[r["metric"]]) <= 0.02 * profile[r["metric"]]
