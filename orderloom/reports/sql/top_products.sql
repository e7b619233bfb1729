-- The ten products with the highest net revenue; gross revenue is already discounted.
SELECT
    product_name,
    category,
    try_sum(units) AS units_sold,
    sum(revenue) AS gross_revenue,
    sum(net_revenue) AS net_revenue
FROM IDENTIFIER(:enriched)
GROUP BY ALL
ORDER BY net_revenue DESC NULLS LAST, product_name, category
LIMIT 10
