"""Shared DuckDB SQL fragments for the reference SQL that states what each job returns.

The reference SQL of a job is a module-level constant beside the job's code;
tests run it with DuckDB over the same tables and compare.
"""

# Complete events: the four raw fields are non-null.
COMPLETE = 'user_id IS NOT NULL AND product_id IS NOT NULL AND action IS NOT NULL AND "timestamp" IS NOT NULL'

# Strict event time of column "timestamp" as a UTC timestamp, else NULL.
STRICT_TIME = (
    "CASE WHEN regexp_full_match(\"timestamp\", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN CASE WHEN regexp_matches(\"timestamp\", '(Z|[+-]\\d{2}:\\d{2})$') "
    "THEN timezone('UTC', try_cast(\"timestamp\" AS TIMESTAMPTZ)) "
    "ELSE try_cast(\"timestamp\" AS TIMESTAMP) END END"
)

# The calendar day of an hour key.
DT_DAY = "CAST(substr(dt, 1, 10) AS DATE)"

# Catalog price text read as a decimal number, else NULL.
PRICE = "CASE WHEN regexp_full_match(price, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN try_cast(price AS DOUBLE) END"

# The flagship result: per counted product and matching catalog row.
ACTIVITY = f"""
SELECT c.product_id, c.click_count, p.product_name, p.category, {PRICE.replace('price', 'p.price')} AS price
FROM (SELECT product_id, count(action) AS click_count FROM lake_events WHERE {COMPLETE} GROUP BY product_id) c
JOIN product_catalog p ON p.product_id = c.product_id
"""
