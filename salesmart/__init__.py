"""salesmart: sales data-quality and profit analytics on Apache Spark.

Raw customer, product and order extracts are loaded with lineage, cleaned,
deduplicated, checked against thirteen order-line rules, enriched through
lookups that never lose a sale, reconciled and aggregated into profit
reports. Every step is a lazy DataFrame transformation built from Spark's
built-in expressions, so Catalyst plans, prunes and parallelizes it.
"""

__version__ = "0.1.0"
