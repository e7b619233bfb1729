"""DuckDB reference queries that provide expected results for the change feed tests."""

from orderloom.functions.duckdb_sql import (
    ENRICHED,
    ORDER_COLUMNS_SQL,
    enriched,
    sum_or_zero,
)
from orderloom.reports.duckdb_sql import build_results_sql

LATEST_CHANGES = """(
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
)"""

ORDERS_MERGE_CHANGES = f"""
SELECT {ORDER_COLUMNS_SQL} FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT {ORDER_COLUMNS_SQL} FROM {LATEST_CHANGES}"""

MERGED_RESULTS = build_results_sql(enriched(f"({ORDERS_MERGE_CHANGES})"))

MONTHLY_INCREMENTAL_REFRESH = MERGED_RESULTS["monthly"]

ORDER_VERSION_HISTORY = f"""
SELECT order_id, (count(*) FILTER (change_type <> 'delete') OVER timeline)::INTEGER AS version,
    change_id, changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to,
    revenue, is_returned
FROM {enriched("(SELECT DISTINCT * FROM order_changes)")}
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, change_id)
QUALIFY change_type <> 'delete'"""

MONTHLY_RESTATEMENTS = f"""
WITH spans AS (
    SELECT month, revenue, '' AS since,
        (SELECT strftime(min(changed_at), '%Y-%m') FROM order_changes WHERE order_id = o.order_id)
            AS until
    FROM {ENRICHED} o
    UNION ALL
    SELECT strftime(date, '%Y-%m'), revenue,
        strftime(valid_from, '%Y-%m'), strftime(valid_to, '%Y-%m')
    FROM ({ORDER_VERSION_HISTORY})
    JOIN (SELECT DISTINCT change_id, date FROM order_changes) USING (change_id)
), month_ends AS (
    SELECT month, as_of_month
    FROM (SELECT month, min(since) AS since FROM spans GROUP BY month) JOIN (
        SELECT strftime(unnest(generate_series(
            date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)), '%Y-%m')
            AS as_of_month
        FROM order_changes
    ) ON as_of_month >= since
), states AS (
    SELECT e.month, as_of_month, revenue,
        since <= as_of_month AND coalesce(until > as_of_month, true) AS holds,
        since < as_of_month AND coalesce(until >= as_of_month, true) AS held
    FROM month_ends e JOIN spans s ON s.month IS NOT DISTINCT FROM e.month
)
SELECT month, as_of_month, count(*) FILTER (holds) AS n_rows,
    {sum_or_zero("if(holds, states.revenue, 0)")} AS revenue,
    {sum_or_zero("(holds::INT - held::INT) * states.revenue::DECIMAL(28,2)")} AS revenue_change
FROM states GROUP BY month, as_of_month"""

FEED_DELAYS = """
SELECT day, count(*) AS changes, sum(deliveries - 1)::BIGINT AS repeated_deliveries,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s,
    max(delay) AS max_delay_s
FROM (
    SELECT change_id, received_at::DATE AS day, count(*) AS deliveries,
        floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM order_changes GROUP BY ALL
)
GROUP BY day"""
