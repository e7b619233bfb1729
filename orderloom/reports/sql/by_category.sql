-- Sales per category and sub-category, with each one's share of all revenue.
WITH sales AS (
    SELECT
        category,
        sub_category,
        count(order_id) AS orders,
        try_sum(units) AS units_sold,
        sum(revenue) AS revenue
    FROM IDENTIFIER(:enriched)
    GROUP BY ALL
),
shop AS (
    SELECT nullif(sum(revenue), 0) AS total FROM IDENTIFIER(:enriched)
)
SELECT
    *,
    TRY_CAST((revenue * 100000 DIV (SELECT total FROM shop)) * 0.001 AS DECIMAL(18, 2))
        AS revenue_share_pct
FROM sales
ORDER BY revenue DESC NULLS LAST, category, sub_category
