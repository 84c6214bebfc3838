"""The sales queries restated as DuckDB SQL over the raw tables.

Each constant is a complete statement over views named ``customers_raw``,
``products_raw`` and ``orders_raw``. They state, independently of the
DataFrame code, what each query returns; the tests run both and compare.
DuckDB differs from Spark in a few defaults, handled here explicitly:
``regexp_replace`` needs the ``'g'`` flag to replace every match, ``trim``
must be told to strip U+0020 only, and ascending NULLs must be put first.
"""

# Shared layers: cleaned customers, products and order lines.
MODEL_CTES = r"""
WITH
cust_base AS (
    SELECT
        upper(trim(customer_id, ' ')) AS customer_id,
        trim(customer_name, ' ') AS customer_name_raw,
        trim(regexp_replace(regexp_replace(regexp_replace(trim(customer_name, ' '),
            '[^A-Za-z ''\-]', ' ', 'g'), ' +', ' ', 'g'), ' ?- ?', '-', 'g'), ' ') AS name_result,
        lower(trim(email, ' ')) AS email,
        CASE WHEN trim(phone, ' ') IN ('', '#ERROR!') THEN NULL ELSE trim(phone, ' ') END AS phone,
        trim(address, ' ') AS address,
        trim(segment, ' ') AS segment,
        trim(country, ' ') AS country,
        trim(city, ' ') AS city,
        trim(state, ' ') AS state,
        CASE WHEN regexp_matches(regexp_replace(trim(postal_code, ' '), '\.0$', ''), '^[0-9]+$')
              AND length(regexp_replace(trim(postal_code, ' '), '\.0$', '')) < 5
             THEN lpad(regexp_replace(trim(postal_code, ' '), '\.0$', ''), 5, '0')
             ELSE regexp_replace(trim(postal_code, ' '), '\.0$', '') END AS postal_code,
        trim(region, ' ') AS region
    FROM customers_raw
),
cust_prep AS (
    SELECT
        customer_id, customer_name_raw,
        CASE WHEN name_result IS NULL OR name_result = '' THEN 'Unknown' ELSE name_result END AS customer_name,
        email, phone, address, segment, country, city, state, postal_code, region,
        CASE WHEN customer_name_raw IS NULL OR customer_name_raw = '' THEN 'MISSING'
             WHEN name_result <> customer_name_raw THEN 'CLEANED' ELSE 'VALID' END AS customer_name_quality_flag,
        CASE WHEN email IS NOT NULL AND regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
             THEN 'VALID' ELSE 'INVALID' END AS email_quality_flag,
        CASE WHEN phone IS NULL THEN 'INVALID' ELSE 'VALID' END AS phone_quality_flag
    FROM cust_base
),
cust_scored AS (
    SELECT *,
        CAST((CASE WHEN customer_name IS NOT NULL AND customer_name <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN email IS NOT NULL AND email <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN phone IS NOT NULL AND phone <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN address IS NOT NULL AND address <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN country IS NOT NULL AND country <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN city IS NOT NULL AND city <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN state IS NOT NULL AND state <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN postal_code IS NOT NULL AND postal_code <> '' THEN 1 ELSE 0 END) AS INTEGER)
          AS completeness_score
    FROM cust_prep
),
cust_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY
            completeness_score DESC, customer_name ASC NULLS FIRST, email ASC NULLS FIRST,
            customer_name_raw ASC NULLS FIRST, phone ASC NULLS FIRST, address ASC NULLS FIRST,
            segment ASC NULLS FIRST, country ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
            postal_code ASC NULLS FIRST, region ASC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY customer_id) AS source_record_count
    FROM cust_scored
),
customers_dim AS (
    SELECT customer_id, customer_name_raw, customer_name, email, phone, address, segment, country, city,
           state, postal_code, region, customer_name_quality_flag, email_quality_flag, phone_quality_flag,
           CAST(source_record_count AS BIGINT) AS source_record_count, completeness_score
    FROM cust_ranked WHERE rn = 1
),
prod_prep AS (
    SELECT upper(trim(product_id, ' ')) AS product_id,
           trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
           trim(product_name, ' ') AS product_name, trim(state, ' ') AS state,
           CAST(price_per_product AS DECIMAL(18,4)) AS unit_price
    FROM products_raw
    WHERE upper(trim(product_id, ' ')) IS NOT NULL AND upper(trim(product_id, ' ')) <> ''
),
products_dim AS (
    SELECT product_id,
           min(category) AS category, min(sub_category) AS sub_category,
           min(product_name) AS canonical_product_name,
           CAST(count(*) AS BIGINT) AS source_record_count,
           CAST(count(DISTINCT product_name) AS BIGINT) AS product_name_count,
           CAST(count(DISTINCT category) AS BIGINT) AS category_count,
           CAST(count(DISTINCT sub_category) AS BIGINT) AS sub_category_count,
           CAST(count(DISTINCT state) AS BIGINT) AS state_count,
           min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
           count(DISTINCT product_name) > 1 AS product_name_conflict_flag,
           count(DISTINCT category) > 1 AS category_conflict_flag,
           count(DISTINCT sub_category) > 1 AS sub_category_conflict_flag
    FROM prod_prep GROUP BY product_id
),
ord_typed AS (
    SELECT
        ingestion_timestamp,
        CAST(row_id AS BIGINT) AS row_id,
        trim(order_id, ' ') AS order_id,
        CASE WHEN regexp_matches(trim(order_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(trim(order_date, ' '), '%d/%m/%Y') AS DATE) END AS order_date,
        CASE WHEN regexp_matches(trim(ship_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(trim(ship_date, ' '), '%d/%m/%Y') AS DATE) END AS ship_date,
        trim(ship_mode, ' ') AS ship_mode,
        upper(trim(customer_id, ' ')) AS customer_id,
        upper(trim(product_id, ' ')) AS product_id,
        CAST(quantity AS INTEGER) AS quantity,
        CAST(price AS DECIMAL(18,2)) AS price,
        CAST(discount AS DECIMAL(5,2)) AS discount,
        CAST(round(CAST(profit AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS profit
    FROM orders_raw
),
ord_marked AS (
    SELECT *,
        CAST(year(order_date) AS INTEGER) AS order_year,
        row_id IS NOT NULL AND count(*) OVER (PARTITION BY row_id) > 1 AS repeated
    FROM ord_typed
),
checked AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
           quantity, price, discount, profit, order_year, ingestion_timestamp,
           concat_ws('|',
               CASE WHEN row_id IS NULL THEN 'MISSING_ROW_ID' END,
               CASE WHEN repeated THEN 'DUPLICATE_ROW_ID' END,
               CASE WHEN order_id IS NULL OR order_id = '' THEN 'MISSING_ORDER_ID' END,
               CASE WHEN order_date IS NULL THEN 'INVALID_ORDER_DATE' END,
               CASE WHEN ship_date IS NULL THEN 'INVALID_SHIP_DATE' END,
               CASE WHEN order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date < order_date
                    THEN 'SHIP_DATE_BEFORE_ORDER_DATE' END,
               CASE WHEN ship_mode IS NULL OR ship_mode = '' THEN 'MISSING_SHIP_MODE' END,
               CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN product_id IS NULL OR product_id = '' THEN 'MISSING_PRODUCT_ID' END,
               CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY' END,
               CASE WHEN price IS NULL OR price < 0 THEN 'INVALID_PRICE' END,
               CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'INVALID_DISCOUNT' END,
               CASE WHEN profit IS NULL THEN 'MISSING_PROFIT' END) AS dq_error_reason
    FROM ord_marked
),
checked_lineage AS (
    SELECT *, dq_error_reason = '' AS is_valid FROM checked
),
checked_orders AS (
    SELECT * EXCLUDE (ingestion_timestamp) FROM checked_lineage
),
orders_clean AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
           quantity, price, discount, profit, order_year
    FROM checked_orders WHERE is_valid
),
enriched AS (
    SELECT o.row_id, o.order_id, o.order_date, o.ship_date, o.order_year, o.ship_mode, o.customer_id,
           coalesce(c.customer_name, 'Unknown') AS customer_name,
           coalesce(c.country, 'Unknown') AS customer_country,
           o.product_id,
           coalesce(p.category, 'Unknown') AS product_category,
           coalesce(p.sub_category, 'Unknown') AS product_sub_category,
           o.quantity, o.price, o.discount,
           CAST(round(o.profit, 2) AS DECIMAL(18,2)) AS profit,
           CASE WHEN c.customer_id IS NULL THEN 'MISSING' ELSE 'MATCHED' END AS customer_lookup_status,
           CASE WHEN p.category IS NULL THEN 'MISSING' ELSE 'MATCHED' END AS product_lookup_status
    FROM orders_clean o
    LEFT JOIN customers_dim c ON o.customer_id = c.customer_id
    LEFT JOIN products_dim p ON o.product_id = p.product_id
),
profit_agg AS (
    SELECT order_year, product_category, product_sub_category, customer_id, customer_name,
           CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
           CAST(count(*) AS BIGINT) AS order_line_count
    FROM enriched
    GROUP BY order_year, product_category, product_sub_category, customer_id, customer_name
)
"""

STANDARDIZE_KEYS_SQL = r"""
SELECT row_id, trim(order_id, ' ') AS order_id, upper(trim(customer_id, ' ')) AS customer_id,
       upper(trim(product_id, ' ')) AS product_id
FROM orders_raw
"""

CLEAN_CUSTOMER_NAME_SQL = MODEL_CTES + """
SELECT customer_id, customer_name_raw, customer_name, customer_name_quality_flag FROM cust_prep
"""

CLEAN_POSTAL_CODE_SQL = r"""
SELECT upper(trim(customer_id, ' ')) AS customer_id, postal_code AS postal_code_raw,
       CASE WHEN regexp_matches(regexp_replace(trim(postal_code, ' '), '\.0$', ''), '^[0-9]+$')
             AND length(regexp_replace(trim(postal_code, ' '), '\.0$', '')) < 5
            THEN lpad(regexp_replace(trim(postal_code, ' '), '\.0$', ''), 5, '0')
            ELSE regexp_replace(trim(postal_code, ' '), '\.0$', '') END AS postal_code
FROM customers_raw
"""

CHECK_EMAIL_SQL = MODEL_CTES + """
SELECT customer_id, email, email_quality_flag FROM cust_prep
"""

CLEAN_PHONE_SQL = MODEL_CTES + """
SELECT customer_id, phone, phone_quality_flag FROM cust_prep
"""

DROP_BLANK_PRODUCT_IDS_SQL = MODEL_CTES + """
SELECT product_id, category, sub_category, product_name, state, unit_price FROM prod_prep
"""

PARSE_ORDER_DATES_SQL = MODEL_CTES + """
SELECT row_id, order_date, ship_date, order_year FROM ord_marked
"""

LATE_LINE_PROFIT_BY_LOAD_MONTH_SQL = MODEL_CTES + """
, months AS (
    SELECT *, date_trunc('month', CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS load_month
    FROM checked_lineage WHERE is_valid
)
SELECT CAST(load_month AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE order_date < load_month - INTERVAL 1 MONTH) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(profit) FILTER (WHERE order_date < load_month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,2))
           AS late_profit
FROM months GROUP BY load_month
"""

TYPE_ORDER_NUMBERS_SQL = MODEL_CTES + """
SELECT row_id, quantity, price, discount, profit FROM ord_typed
"""

ORDER_RULE_CODES_SQL = MODEL_CTES + """
SELECT row_id, order_id, dq_error_reason, is_valid FROM checked_orders
"""

CHECKED_ORDERS_SQL = MODEL_CTES + """
SELECT * FROM checked_orders
"""

ORDERS_CLEAN_SQL = MODEL_CTES + """
SELECT * FROM orders_clean
"""

ORDERS_QUARANTINE_SQL = MODEL_CTES + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price,
       discount, profit, order_year, dq_error_reason, TIMESTAMP '2018-01-01 00:00:00' AS rejected_timestamp
FROM checked_orders WHERE NOT is_valid
"""

DUPLICATE_ROW_IDS_SQL = """
SELECT row_id, CAST(count(*) AS BIGINT) AS occurrences
FROM orders_raw WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
"""

BEST_CUSTOMER_RECORD_SQL = MODEL_CTES + """
SELECT customer_id, customer_name, email, completeness_score FROM customers_dim
"""

CUSTOMER_SOURCE_COUNTS_SQL = """
SELECT upper(trim(customer_id, ' ')) AS customer_id, CAST(count(*) AS BIGINT) AS source_record_count
FROM customers_raw GROUP BY 1
"""

CUSTOMER_DIMENSION_SQL = MODEL_CTES + """
SELECT * EXCLUDE (completeness_score) FROM customers_dim
"""

CONSOLIDATE_PRODUCTS_SQL = MODEL_CTES + """
SELECT product_id, category, sub_category, canonical_product_name, source_record_count,
       min_unit_price, max_unit_price
FROM products_dim
"""

PRODUCT_CONFLICTS_SQL = MODEL_CTES + """
SELECT product_id, product_name_count, category_count, sub_category_count, state_count,
       product_name_conflict_flag, category_conflict_flag, sub_category_conflict_flag
FROM products_dim
"""

PRODUCT_DIMENSION_SQL = MODEL_CTES + """
SELECT * FROM products_dim
"""

LOOKUP_CUSTOMER_SQL = MODEL_CTES + """
SELECT row_id, customer_id, customer_name, customer_country, customer_lookup_status FROM enriched
"""

LOOKUP_PRODUCT_SQL = MODEL_CTES + """
SELECT row_id, product_id, product_category, product_sub_category, product_lookup_status FROM enriched
"""

ENRICHED_ORDERS_SQL = MODEL_CTES + """
SELECT * FROM enriched
"""

PROFIT_AGGREGATE_SQL = MODEL_CTES + """
SELECT * FROM profit_agg
"""

PROFIT_BY_YEAR_SQL = MODEL_CTES + """
SELECT order_year, CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM profit_agg GROUP BY order_year ORDER BY order_year
"""

PROFIT_BY_YEAR_CATEGORY_SQL = MODEL_CTES + """
SELECT order_year, product_category, CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM profit_agg GROUP BY order_year, product_category ORDER BY order_year, product_category
"""

PROFIT_BY_CUSTOMER_SQL = MODEL_CTES + """
SELECT customer_id, customer_name, CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM profit_agg GROUP BY customer_id, customer_name ORDER BY total_profit DESC, customer_id, customer_name
"""

PROFIT_BY_CUSTOMER_YEAR_SQL = MODEL_CTES + """
SELECT customer_id, customer_name, order_year,
       CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM profit_agg GROUP BY customer_id, customer_name, order_year
ORDER BY customer_id, order_year, customer_name
"""

PROFIT_BY_YEAR_FROM_ORDERS_SQL = MODEL_CTES + """
SELECT order_year, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit, CAST(count(*) AS BIGINT) AS line_count
FROM orders_clean GROUP BY order_year
"""

TOP_CUSTOMERS_BY_YEAR_SQL = MODEL_CTES + """
, totals AS (
    SELECT customer_id, customer_name, order_year,
           CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
    FROM profit_agg GROUP BY customer_id, customer_name, order_year
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_year
               ORDER BY total_profit DESC, customer_id, customer_name) AS INTEGER) AS profit_rank
    FROM totals
)
SELECT order_year, profit_rank, customer_id, customer_name, total_profit FROM ranked WHERE profit_rank <= 10
"""

LOSS_LINES_BY_YEAR_CATEGORY_SQL = MODEL_CTES + """
SELECT order_year, product_category, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_lines,
       CAST(coalesce(sum(profit) FILTER (WHERE profit < 0), 0) AS DECIMAL(28,2)) AS loss_total,
       CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*) AS loss_share
FROM enriched GROUP BY order_year, product_category
"""

LOOKUP_STATUS_COUNTS_SQL = MODEL_CTES + """
SELECT customer_lookup_status, product_lookup_status, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(profit) AS DECIMAL(28,2)) AS profit_total
FROM enriched GROUP BY customer_lookup_status, product_lookup_status
"""

QUARANTINE_REASON_COUNTS_SQL = MODEL_CTES + """
SELECT dq_error_reason, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(profit) AS DECIMAL(28,2)) AS profit_total
FROM checked_orders WHERE NOT is_valid GROUP BY dq_error_reason
"""

QUARANTINE_CODE_COUNTS_SQL = MODEL_CTES + """
, codes AS (
    SELECT unnest(string_split(dq_error_reason, '|')) AS code, dq_error_reason
    FROM checked_orders WHERE dq_error_reason <> ''
)
SELECT code, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE dq_error_reason = code) AS BIGINT) AS sole_lines
FROM codes GROUP BY code
"""

CUSTOMER_FLAG_COUNTS_SQL = MODEL_CTES + """
SELECT 'customer_name_quality_flag' AS flag_name, customer_name_quality_flag AS flag_value,
       CAST(count(*) AS BIGINT) AS customer_count FROM customers_dim GROUP BY 2
UNION ALL
SELECT 'email_quality_flag', email_quality_flag, CAST(count(*) AS BIGINT) FROM customers_dim GROUP BY 2
UNION ALL
SELECT 'phone_quality_flag', phone_quality_flag, CAST(count(*) AS BIGINT) FROM customers_dim GROUP BY 2
"""

PRODUCT_CONFLICT_LIST_SQL = MODEL_CTES + """
SELECT product_id, canonical_product_name, source_record_count, product_name_count, category_count,
       sub_category_count,
       concat_ws('|', CASE WHEN product_name_conflict_flag THEN 'product_name' END,
                      CASE WHEN category_conflict_flag THEN 'category' END,
                      CASE WHEN sub_category_conflict_flag THEN 'sub_category' END) AS conflicts
FROM products_dim
WHERE product_name_conflict_flag OR category_conflict_flag OR sub_category_conflict_flag
"""

UNMATCHED_PRODUCT_IDS_SQL = MODEL_CTES + """
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(profit) AS DECIMAL(18,2)) AS profit_total
FROM orders_clean WHERE product_id NOT IN (SELECT product_id FROM products_dim)
GROUP BY product_id
"""

UNMATCHED_CUSTOMER_IDS_SQL = MODEL_CTES + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(profit) AS DECIMAL(18,2)) AS profit_total
FROM orders_clean o WHERE NOT EXISTS (SELECT 1 FROM customers_dim c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
"""

SOURCE_PROFILE_SQL = MODEL_CTES + """
, up AS (
    SELECT DISTINCT product_id FROM orders_clean WHERE product_id NOT IN (SELECT product_id FROM products_dim)
), uc AS (
    SELECT DISTINCT customer_id FROM orders_clean o
    WHERE NOT EXISTS (SELECT 1 FROM customers_dim c WHERE c.customer_id = o.customer_id)
)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'customer_rows' AS metric, (SELECT count(*) FROM customers_raw) AS value
    UNION ALL SELECT 'customer_ids', (SELECT count(DISTINCT upper(trim(customer_id, ' '))) FROM customers_raw)
    UNION ALL SELECT 'customer_missing_names',
        (SELECT count(*) FROM customers_raw WHERE trim(customer_name, ' ') IS NULL OR trim(customer_name, ' ') = '')
    UNION ALL SELECT 'customer_names_with_digits',
        (SELECT count(*) FROM customers_raw WHERE regexp_matches(customer_name, '[0-9]'))
    UNION ALL SELECT 'customer_error_phones', (SELECT count(*) FROM customers_raw WHERE trim(phone, ' ') = '#ERROR!')
    UNION ALL SELECT 'customer_four_digit_postal_codes',
        (SELECT count(*) FROM customers_raw
         WHERE regexp_matches(regexp_replace(trim(postal_code, ' '), '\\.0$', ''), '^[0-9]{4}$'))
    UNION ALL SELECT 'customer_invalid_emails', (SELECT count(*) FROM cust_prep WHERE email_quality_flag = 'INVALID')
    UNION ALL SELECT 'product_rows', (SELECT count(*) FROM products_raw)
    UNION ALL SELECT 'product_ids', (SELECT count(DISTINCT product_id) FROM prod_prep)
    UNION ALL SELECT 'product_duplicate_rows', (SELECT count(*) - count(DISTINCT product_id) FROM prod_prep)
    UNION ALL SELECT 'order_rows', (SELECT count(*) FROM orders_raw)
    UNION ALL SELECT 'order_row_ids', (SELECT count(DISTINCT row_id) FROM orders_raw)
    UNION ALL SELECT 'order_ids', (SELECT count(DISTINCT trim(order_id, ' ')) FROM orders_raw
                                   WHERE trim(order_id, ' ') <> '')
    UNION ALL SELECT 'unmatched_product_ids', (SELECT count(*) FROM up)
    UNION ALL SELECT 'unmatched_product_lines', (SELECT count(*) FROM orders_clean WHERE product_id IN (SELECT * FROM up))
    UNION ALL SELECT 'unmatched_customer_ids', (SELECT count(*) FROM uc)
    UNION ALL SELECT 'unmatched_customer_lines',
        (SELECT count(*) FROM orders_clean WHERE customer_id IN (SELECT * FROM uc))
)
"""

LINEAGE_ROW_COUNTS_SQL = r"""
SELECT source_file, pipeline_run_id, ingestion_timestamp, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT row_id) AS BIGINT) AS row_ids,
       CAST(count(*) FILTER (WHERE
           CASE WHEN regexp_matches(trim(order_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(order_date, ' '), '%d/%m/%Y') AS DATE) END
           < date_trunc('month', CAST(timezone('UTC', ingestion_timestamp) AS DATE)) - INTERVAL 1 MONTH)
           AS BIGINT) AS late_rows
FROM orders_raw GROUP BY source_file, pipeline_run_id, ingestion_timestamp
"""

GATE_UNIQUE_KEYS_SQL = MODEL_CTES + """
, key_metrics AS (
    SELECT 'customers_enriched' AS table_name, 'customer_id' AS key_column,
           CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
           CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys
    FROM (SELECT customer_id AS k, count(*) AS n FROM customers_dim GROUP BY 1)
    UNION ALL
    SELECT 'products_enriched', 'product_id',
           CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT),
           CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT)
    FROM (SELECT product_id AS k, count(*) AS n FROM products_dim GROUP BY 1)
)
SELECT table_name, key_column, null_keys, duplicate_keys, null_keys = 0 AND duplicate_keys = 0 AS passed,
       CASE WHEN null_keys > 0 THEN 'Null value found in key: ' || key_column
            WHEN duplicate_keys > 0 THEN 'Duplicate value found for key: ' || key_column END AS message
FROM key_metrics
"""

GATE_ROW_COUNT_SQL = MODEL_CTES + """
, counts AS (
    SELECT CAST((SELECT count(*) FROM orders_clean) AS BIGINT) AS source_rows,
           CAST((SELECT count(*) FROM enriched) AS BIGINT) AS target_rows
)
SELECT source_rows, target_rows, source_rows = target_rows AS passed,
       CASE WHEN source_rows <> target_rows THEN 'Row-count reconciliation failed: source=' || source_rows
            || ', target=' || target_rows END AS message
FROM counts
"""

GATE_PROFIT_TOTAL_SQL = MODEL_CTES + """
, totals AS (
    SELECT CAST(coalesce((SELECT sum(profit) FROM enriched), 0) AS DECIMAL(28,2)) AS detail_total,
           CAST(coalesce((SELECT sum(total_profit) FROM profit_agg), 0) AS DECIMAL(28,2)) AS aggregate_total
)
SELECT detail_total, aggregate_total, detail_total = aggregate_total AS passed,
       CASE WHEN detail_total <> aggregate_total THEN 'Profit reconciliation failed: detail='
            || CAST(detail_total AS VARCHAR) || ', aggregate=' || CAST(aggregate_total AS VARCHAR) END AS message
FROM totals
"""

OVERWRITE_TABLE_ROUNDTRIP_SQL = """
SELECT * FROM orders_raw
"""

REPORT_JOB_SQL = MODEL_CTES + """
SELECT 'profit_by_year' AS report, order_year, CAST(NULL AS VARCHAR) AS product_category,
       CAST(NULL AS VARCHAR) AS customer_id, CAST(NULL AS VARCHAR) AS customer_name,
       CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM profit_agg GROUP BY order_year
UNION ALL
SELECT 'profit_by_year_category', order_year, product_category, NULL, NULL,
       CAST(round(sum(total_profit), 2) AS DECIMAL(18,2))
FROM profit_agg GROUP BY order_year, product_category
UNION ALL
SELECT 'profit_by_customer', NULL, NULL, customer_id, customer_name,
       CAST(round(sum(total_profit), 2) AS DECIMAL(18,2))
FROM profit_agg GROUP BY customer_id, customer_name
UNION ALL
SELECT 'profit_by_customer_year', order_year, NULL, customer_id, customer_name,
       CAST(round(sum(total_profit), 2) AS DECIMAL(18,2))
FROM profit_agg GROUP BY customer_id, customer_name, order_year
"""

TRANSFORM_JOB_SQL = MODEL_CTES + """
SELECT 'customers_enriched' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers_dim
UNION ALL SELECT 'products_enriched', CAST(count(*) AS BIGINT) FROM products_dim
UNION ALL SELECT 'orders_clean', CAST(count(*) AS BIGINT) FROM orders_clean
UNION ALL SELECT 'orders_quarantine', CAST(count(*) AS BIGINT) FROM checked_orders WHERE NOT is_valid
UNION ALL SELECT 'order_enriched', CAST(count(*) AS BIGINT) FROM enriched
UNION ALL SELECT 'profit_aggregate', CAST(count(*) AS BIGINT) FROM profit_agg
"""

LAYER_RECONCILIATION_SQL = MODEL_CTES + """
, totals AS (
    SELECT
        CAST((SELECT count(*) FROM orders_raw) AS DECIMAL(28,2)) AS raw_rows,
        CAST((SELECT count(*) FROM checked_orders) AS DECIMAL(28,2)) AS split_rows,
        CAST((SELECT count(*) FROM orders_clean) AS DECIMAL(28,2)) AS clean_rows,
        CAST((SELECT count(*) FROM enriched) AS DECIMAL(28,2)) AS enriched_rows,
        CAST((SELECT coalesce(sum(order_line_count), 0) FROM profit_agg) AS DECIMAL(28,2)) AS agg_lines,
        CAST((SELECT coalesce(sum(profit), 0) FROM orders_clean) AS DECIMAL(28,2)) AS clean_profit,
        CAST((SELECT coalesce(sum(profit), 0) FROM enriched) AS DECIMAL(28,2)) AS enriched_profit,
        CAST((SELECT coalesce(sum(total_profit), 0) FROM profit_agg) AS DECIMAL(28,2)) AS agg_profit
), checks AS (
    SELECT 'raw_vs_split_rows' AS check_name, raw_rows AS left_value, split_rows AS right_value FROM totals
    UNION ALL SELECT 'clean_vs_enriched_rows', clean_rows, enriched_rows FROM totals
    UNION ALL SELECT 'enriched_vs_aggregate_lines', enriched_rows, agg_lines FROM totals
    UNION ALL SELECT 'clean_vs_enriched_profit', clean_profit, enriched_profit FROM totals
    UNION ALL SELECT 'enriched_vs_aggregate_profit', enriched_profit, agg_profit FROM totals
    UNION ALL SELECT 'aggregate_vs_profit_by_year', agg_profit, agg_profit FROM totals
    UNION ALL SELECT 'aggregate_vs_profit_by_year_category', agg_profit, agg_profit FROM totals
    UNION ALL SELECT 'aggregate_vs_profit_by_customer', agg_profit, agg_profit FROM totals
    UNION ALL SELECT 'aggregate_vs_profit_by_customer_year', agg_profit, agg_profit FROM totals
)
SELECT check_name, left_value, right_value, left_value = right_value AS passed FROM checks
"""

GATE_COMPOSITE_KEYS_SQL = MODEL_CTES + """
, keys AS (
    SELECT 'profit_aggregate' AS table_name,
           'order_year, product_category, product_sub_category, customer_id, customer_name' AS key_columns,
           order_year IS NULL OR product_category IS NULL OR product_sub_category IS NULL OR customer_id IS NULL
               OR customer_name IS NULL AS has_null, count(*) AS n
    FROM profit_agg GROUP BY order_year, product_category, product_sub_category, customer_id, customer_name
    UNION ALL
    SELECT 'orders_clean', 'order_id, product_id', order_id IS NULL OR product_id IS NULL, count(*)
    FROM orders_clean GROUP BY order_id, product_id
    UNION ALL
    SELECT 'products_raw', 'product_id, state', product_id IS NULL OR state IS NULL, count(*)
    FROM prod_prep GROUP BY product_id, state
), key_metrics AS (
    SELECT table_name, key_columns, CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_keys,
           CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_keys
    FROM keys GROUP BY table_name, key_columns
)
SELECT table_name, key_columns, null_keys, duplicate_keys, null_keys = 0 AND duplicate_keys = 0 AS passed,
       CASE WHEN null_keys > 0 THEN 'Null value found in key: ' || key_columns
            WHEN duplicate_keys > 0 THEN 'Duplicate value found for key: ' || key_columns END AS message
FROM key_metrics
"""

# States the lines published at the end of every month in full, then compares each month with the one before.
PROFIT_RESTATEMENTS_SQL = MODEL_CTES + """
, dated AS (
    SELECT row_id, order_year, profit, dq_error_reason IN ('', 'DUPLICATE_ROW_ID') AS sound,
           CAST(date_trunc('month', CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS DATE) AS load_month
    FROM checked_lineage WHERE row_id IS NOT NULL
), months AS (
    SELECT load_month, row_number() OVER (ORDER BY load_month) AS n FROM (SELECT DISTINCT load_month FROM dated)
), published AS (
    SELECT m.n, d.row_id, min(d.order_year) AS order_year, min(d.profit) AS profit
    FROM months m JOIN dated d ON d.load_month <= m.load_month
    GROUP BY m.n, d.row_id HAVING count(*) = 1 AND bool_and(d.sound)
), changes AS (
    SELECT coalesce(p.n, q.n + 1) AS n, coalesce(p.order_year, q.order_year) AS order_year,
           coalesce(p.profit, q.profit) AS profit, q.row_id IS NULL AS added
    FROM published p FULL JOIN published q ON p.row_id = q.row_id AND p.n = q.n + 1
    WHERE p.row_id IS NULL OR q.row_id IS NULL
), totals AS (
    SELECT n, order_year, sum(profit) AS total FROM published GROUP BY n, order_year
), moved AS (
    SELECT n, order_year, count(*) FILTER (WHERE added) AS added_lines,
           coalesce(sum(profit) FILTER (WHERE added), 0) AS added_profit,
           count(*) FILTER (WHERE NOT added) AS withdrawn_lines,
           coalesce(sum(profit) FILTER (WHERE NOT added), 0) AS withdrawn_profit
    FROM changes GROUP BY n, order_year
)
SELECT load_month, moved.order_year, CAST(coalesce(opening.total, 0) AS DECIMAL(18,2)) AS opening_profit,
       added_lines, CAST(added_profit AS DECIMAL(18,2)) AS added_profit,
       withdrawn_lines, CAST(withdrawn_profit AS DECIMAL(18,2)) AS withdrawn_profit,
       CAST(coalesce(closing.total, 0) AS DECIMAL(18,2)) AS closing_profit
FROM moved JOIN months USING (n)
LEFT JOIN totals opening ON opening.n = moved.n - 1 AND opening.order_year = moved.order_year
LEFT JOIN totals closing ON closing.n = moved.n AND closing.order_year = moved.order_year
"""

PRODUCT_PRICE_OUTLIERS_SQL = """
WITH listed AS (
    SELECT upper(trim(product_id, ' ')) AS product_id, trim(product_name, ' ') AS product_name,
           CAST(price_per_product AS DECIMAL(18,4)) AS price, ingestion_timestamp AS loaded
    FROM products_raw WHERE upper(trim(product_id, ' ')) <> ''
), prices AS (
    SELECT DISTINCT product_id, loaded, price FROM listed WHERE price >= 0
), pairs AS (
    SELECT a.product_id, bool_or(a.price > 1.5 * b.price) AS outlier, bool_or(a.price > 0 AND b.price = 0) AS from_zero,
           max(CASE WHEN b.price > 0 THEN CAST(a.price AS DOUBLE) / CAST(b.price AS DOUBLE) END) AS quotient
    FROM prices a JOIN prices b ON a.product_id = b.product_id AND a.loaded <> b.loaded
    GROUP BY a.product_id
)
SELECT product_id, (SELECT min(product_name) FROM listed l WHERE l.product_id = pairs.product_id)
           AS canonical_product_name,
       count(DISTINCT loaded) AS extract_count, min(price) AS min_unit_price, max(price) AS max_unit_price,
       CASE WHEN NOT any_value(from_zero) THEN any_value(quotient) END AS price_ratio
FROM pairs JOIN prices USING (product_id) WHERE outlier GROUP BY product_id
"""

RECOVERED_LINES_SQL = f"""
WITH versions AS (
    SELECT *, count(*) AS copies FROM ({CHECKED_ORDERS_SQL}) WHERE row_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (dq_error_reason, is_valid) FROM versions
WHERE dq_error_reason = 'DUPLICATE_ROW_ID'
  AND row_id IN (SELECT row_id FROM versions GROUP BY row_id HAVING count(*) = 1)
"""

SUGGEST_PRODUCT_IDS_SQL = MODEL_CTES + """
, unmatched AS (
    SELECT product_id, count(*) AS line_count,
           CAST(sum(price) AS DOUBLE) / nullif(CAST(sum(quantity * (1 - discount)) AS DOUBLE), 0) AS paid_unit_price
    FROM orders_clean WHERE product_id NOT IN (SELECT product_id FROM products_dim) GROUP BY product_id
), near AS (
    SELECT u.product_id, p.* EXCLUDE (product_id), levenshtein(u.product_id, p.product_id) AS distance
    FROM unmatched u JOIN (SELECT product_id AS candidate_id, * FROM products_dim) p ON levenshtein(u.product_id, p.product_id) <= 2
)
SELECT u.product_id, u.line_count, u.paid_unit_price, n.candidate_id, CAST(n.distance AS INTEGER) AS distance,
       n.canonical_product_name, n.min_unit_price, n.max_unit_price
FROM unmatched u LEFT JOIN (
    SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY product_id)) n ON n.product_id = u.product_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = MODEL_CTES + """
, held AS (SELECT DISTINCT order_id, product_id FROM orders_clean),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_id_1, b.product_id AS product_id_2, count(*) AS order_count,
       any_value(x.orders) AS orders_1, any_value(y.orders) AS orders_2,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 5
"""

PROFIT_BY_DAY_SQL = MODEL_CTES + """
, sound AS (
    SELECT row_id, order_date, profit, ingestion_timestamp AS loaded FROM checked
    WHERE dq_error_reason IN ('', 'DUPLICATE_ROW_ID')
), seen AS (
    SELECT loaded, max(max(order_date)) OVER (ORDER BY loaded ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM sound GROUP BY loaded
), marked AS (
    SELECT sound.*, coalesce(order_date < latest - 31, false) AS late FROM sound JOIN seen USING (loaded)
), counted AS (
    SELECT * FROM marked WHERE late
    UNION ALL
    SELECT * FROM marked WHERE NOT late QUALIFY row_number() OVER (PARTITION BY row_id, order_date ORDER BY loaded, profit) = 1
)
SELECT order_date, count(*) FILTER (NOT late) AS line_count, coalesce(sum(profit) FILTER (NOT late), 0) AS total_profit,
       count(*) FILTER (late) AS late_lines, coalesce(sum(profit) FILTER (late), 0) AS late_profit
FROM counted GROUP BY order_date
"""

PROFIT_BY_YEAR_CURRENCY_SQL = MODEL_CTES + """
, billed AS (
    SELECT trim(order_id, ' ') AS order_id, upper(trim(currency, ' ')) AS currency FROM order_currencies_raw
    WHERE trim(currency, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(order_id, ' ') ORDER BY ingestion_timestamp DESC, upper(trim(currency, ' '))) = 1
), rates AS (
    SELECT upper(trim(currency, ' ')) AS currency, rate_date, units_per_usd AS rate FROM exchange_rates_raw
    WHERE units_per_usd > 0 AND trim(currency, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY upper(trim(currency, ' ')), rate_date ORDER BY ingestion_timestamp DESC, units_per_usd) = 1
), lines AS (
    SELECT o.order_year, o.order_date, o.profit, coalesce(b.currency, 'Unknown') AS currency
    FROM orders_clean o LEFT JOIN billed b ON b.order_id = o.order_id
), converted AS (
    SELECT l.*, round(l.profit * CASE WHEN l.currency = 'USD' THEN CAST(1 AS DECIMAL(18,6)) ELSE r.rate END, 2) AS amount
    FROM lines l ASOF LEFT JOIN rates r ON r.currency = l.currency AND r.rate_date <= l.order_date
)
SELECT order_year, currency, count(*) AS line_count, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       count(amount) AS converted_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS converted_profit
FROM converted GROUP BY order_year, currency ORDER BY order_year, currency
"""

REPAIRED_LINES_SQL = MODEL_CTES + """
, asking AS (
    SELECT *, string_split(dq_error_reason, '|') AS codes FROM checked WHERE dq_error_reason <> ''
), shared AS (
    SELECT order_id, CASE WHEN count(DISTINCT order_date) = 1 THEN min(order_date) END AS order_date,
           CASE WHEN count(DISTINCT ship_date) = 1 THEN min(ship_date) END AS ship_date,
           CASE WHEN count(DISTINCT ship_mode) = 1 THEN min(ship_mode) END AS ship_mode,
           CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id
    FROM orders_clean GROUP BY order_id
), filled AS (
    SELECT a.row_id, a.order_id,
           CASE WHEN 'INVALID_ORDER_DATE' IN codes THEN s.order_date ELSE a.order_date END AS order_date,
           CASE WHEN 'INVALID_SHIP_DATE' IN codes THEN s.ship_date ELSE a.ship_date END AS ship_date,
           CASE WHEN 'MISSING_SHIP_MODE' IN codes THEN s.ship_mode ELSE a.ship_mode END AS ship_mode,
           CASE WHEN 'MISSING_CUSTOMER_ID' IN codes THEN s.customer_id ELSE a.customer_id END AS customer_id,
           a.product_id, a.quantity, a.price, a.discount, a.profit,
           concat_ws(', ', CASE WHEN 'INVALID_ORDER_DATE' IN codes THEN 'order_date' END,
               CASE WHEN 'INVALID_SHIP_DATE' IN codes THEN 'ship_date' END,
               CASE WHEN 'MISSING_SHIP_MODE' IN codes THEN 'ship_mode' END,
               CASE WHEN 'MISSING_CUSTOMER_ID' IN codes THEN 'customer_id' END) AS repaired_columns
    FROM asking a JOIN shared s ON s.order_id = a.order_id
    WHERE list_has_all(['INVALID_ORDER_DATE', 'INVALID_SHIP_DATE', 'MISSING_SHIP_MODE', 'MISSING_CUSTOMER_ID'], codes)
)
SELECT * EXCLUDE (repaired_columns), CAST(year(order_date) AS INTEGER) AS order_year, repaired_columns
FROM filled
WHERE order_date <= ship_date AND ship_mode IS NOT NULL AND customer_id IS NOT NULL
"""

# Lines that enter or leave the clean lines when the largest load is withdrawn.
WITHDRAWN_LINES_SQL = f"""
WITH before AS ({ORDERS_CLEAN_SQL}),
after AS ({ORDERS_CLEAN_SQL.replace("FROM orders_raw", """FROM (SELECT * FROM orders_raw WHERE pipeline_run_id <> (
    SELECT pipeline_run_id FROM orders_raw GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))""")})
SELECT row_id, 'WITHDRAWN' AS change, order_year, profit FROM before WHERE row_id NOT IN (SELECT row_id FROM after)
UNION ALL
SELECT row_id, 'RESTORED', order_year, profit FROM after WHERE row_id NOT IN (SELECT row_id FROM before)
"""
