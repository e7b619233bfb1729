-- The six headline figures. Here and in the other results, DIV cuts a ratio off after its third
-- decimal, so that the cast to two decimals is the only rounding.
WITH totals AS (
    SELECT
        sum(revenue) AS total_revenue,
        sum(net_revenue) AS total_net_revenue,
        sum(CAST(discount AS DECIMAL(18, 6))) AS discounts,
        nullif(count(discount), 0) AS discount_rows,
        sum(is_returned) AS returned_rows,
        nullif(count(*), 0) AS all_rows
    FROM IDENTIFIER(:enriched)
)
SELECT
    (SELECT count(DISTINCT order_id) FROM IDENTIFIER(:enriched)) AS total_orders,
    (SELECT count(DISTINCT customer_id) FROM IDENTIFIER(:enriched)) AS unique_customers,
    total_revenue,
    total_net_revenue,
    CAST((discounts * 100000 DIV discount_rows) * 0.001 AS DECIMAL(18, 2)) AS avg_discount_pct,
    CAST((returned_rows * 100000 DIV all_rows) * 0.001 AS DECIMAL(5, 2)) AS return_rate_pct
FROM totals
