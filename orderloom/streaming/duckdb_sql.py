"""Batch DuckDB SQL queries giving each stream's expected final result, used by the tests."""

from orderloom.changes.duckdb_sql import MERGED_RESULTS, LATEST_CHANGES
from orderloom.functions.duckdb_sql import (
    NET_REVENUE,
    ORDER_COLUMNS_SQL,
    PRODUCT_SORT_ORDER,
    RETURN_RATE,
    REVENUE,
    UNITS_SOLD,
    band,
    enriched,
    upper_key,
)
from orderloom.sources.duckdb_sql import EXPORTED_ORDERS

_INSERTS = enriched(
    "(SELECT DISTINCT * FROM order_changes WHERE change_type = 'insert')"
)

STREAM_EXPORT_INGEST = f"""
SELECT export_date, file_id, count(*) AS loaded_rows, min(date) AS first_date,
    max(date) AS last_date, {REVENUE}
FROM {enriched(EXPORTED_ORDERS)} GROUP BY ALL"""

STREAM_ENRICHED_ORDERS = f"""
SELECT change_id, changed_at, order_id, customer_id, revenue, net_revenue, is_returned, month
FROM {_INSERTS}"""

STREAM_ORDERS_UPSERT = (
    f"SELECT {ORDER_COLUMNS_SQL}, change_id, changed_at FROM {LATEST_CHANGES}"
)

STREAM_KPIS = MERGED_RESULTS["kpis"]

STREAM_RETURN_BANDS = f"""
SELECT *, {band("return_rate_pct")} AS band
FROM (
    SELECT product_name, category, count(*) AS total_orders,
        sum(is_returned)::BIGINT AS total_returns, {RETURN_RATE}
    FROM {enriched(LATEST_CHANGES)} GROUP BY ALL
)
WHERE total_orders >= 2"""

STREAM_HOURLY_REVENUE = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, region, count(*) AS orders, {REVENUE}
FROM {_INSERTS} WHERE received_at <= changed_at + INTERVAL 1 HOUR GROUP BY ALL"""

STREAM_DAILY_TOP_PRODUCTS = f"""
SELECT day,
    (row_number() OVER (
        PARTITION BY day ORDER BY net_revenue DESC NULLS LAST, {PRODUCT_SORT_ORDER}
    ))::INTEGER AS position,
    * EXCLUDE (day)
FROM (
    SELECT changed_at::DATE AS day, product_name, category, {UNITS_SOLD}, {NET_REVENUE}
    FROM {_INSERTS} GROUP BY ALL
)
QUALIFY position <= 10"""

STREAM_ORDER_SESSIONS = f"""
WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM {_INSERTS} WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY changed_at) AS n
    FROM marked
)
SELECT customer_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS orders,
    {REVENUE}
FROM numbered GROUP BY customer_id, n"""

STREAM_RETURN_MATCH = f"""
SELECT entry_id, change_id, o.order_id, product_name, changed_at AS ordered_at, logged_at,
    units_returned
FROM returns_log r JOIN {_INSERTS} o ON {upper_key("r.order_id")} = {upper_key("o.order_id")}
WHERE logged_at BETWEEN changed_at AND changed_at + INTERVAL 720 HOUR"""
