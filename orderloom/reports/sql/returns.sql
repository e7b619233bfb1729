-- Returns of every product with at least two orders, worst rate first.
SELECT
    product_name,
    category,
    count(order_id) AS total_orders,
    sum(is_returned) AS total_returns,
    CAST((sum(is_returned) * 100000 DIV count(*)) * 0.001 AS DECIMAL(5, 2)) AS return_rate_pct,
    sum(if(is_returned = 1, revenue, 0)) AS returned_revenue
FROM IDENTIFIER(:enriched)
GROUP BY ALL
HAVING total_orders >= 2
ORDER BY return_rate_pct DESC, product_name, category
