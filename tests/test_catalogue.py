"""Reports that join order lines with history or summaries, against the plain lines."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.plans import catalogue, history
from salesmart.plans import queries as q


def test_each_line_counts_under_its_segment_of_the_day(spark, odd_dir):
    clean = q.SalesModel(spark, odd_dir).clean.select("customer_id", "order_date", "order_year", "profit")
    versions = defaultdict(list)
    for v in q.customer_dimension_history(spark, odd_dir).orderBy("valid_from").collect():
        versions[v.customer_id].append((v.valid_from.date(), v.valid_from, v.segment))
    lines, customers, profit = defaultdict(int), defaultdict(set), defaultdict(Decimal)
    for line in clean.collect():
        segment = versions[line.customer_id][0][2] if versions[line.customer_id] else None
        for day, start, named in versions[line.customer_id]:
            if day < line.order_date or day == line.order_date and start.time().isoformat() == "00:00:00":
                segment = named
        key = (line.order_year, "Unknown" if segment is None else segment)
        lines[key] += 1
        customers[key].add(line.customer_id)
        profit[key] += line.profit
    out = q.profit_by_segment_at_order_date(spark, odd_dir).collect()
    assert {(r.order_year, r.segment): tuple(r)[2:] for r in out} == {
        key: (lines[key], len(customers[key]), profit[key]) for key in lines}


def test_a_later_extract_moves_no_earlier_line(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/customers_raw.parquet")
    loads = [r[0] for r in raw.select("ingestion_timestamp").distinct().orderBy("ingestion_timestamp").collect()]
    middle = loads[len(loads) // 2]
    known = raw.filter(F.col("ingestion_timestamp") <= middle)
    clean = q.SalesModel(spark, odd_dir).clean.filter(F.col("order_date") <= F.lit(middle).cast("date"))
    clean = clean.join(history.customer_dimension_history(known).select("customer_id").distinct(), "customer_id", "left_semi")
    then, now = (history.profit_by_segment_at_order_date(clean, history.customer_dimension_history(df)).collect() for df in (known, raw))
    assert sorted(then) == sorted(now) and then


def test_price_quantiles_stay_within_half_a_percent(spark, odd_dir):
    prices = defaultdict(list)
    for line in q.SalesModel(spark, odd_dir).enriched.select("product_category", "order_year", "price", "quantity").collect():
        prices[line.product_category, line.order_year].append(float(line.price) / line.quantity)
    out = q.price_quantiles_by_category(spark, odd_dir).collect()
    assert {(r.product_category, r.order_year): r.line_count for r in out} == {key: len(values) for key, values in prices.items()}
    for row in out:
        values = prices[row.product_category, row.order_year]
        for percent in catalogue.PERCENTILES:
            estimate, n = row[f"p{percent}"], len(values)
            assert sum(v < estimate for v in values) <= (percent / 100 + 0.005) * n
            assert sum(v <= estimate for v in values) >= (percent / 100 - 0.005) * n
