-- Sales and return rate per region and city.
SELECT
    region,
    city,
    count(order_id) AS orders,
    sum(revenue) AS revenue,
    sum(net_revenue) AS net_revenue,
    CAST((sum(is_returned) * 100000 DIV count(*)) * 0.001 AS DECIMAL(5, 2)) AS return_rate_pct
FROM IDENTIFIER(:enriched)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, region, city
