-- Customers and sales per segment; a customer seen in two segments counts in both.
-- Taking off the remainder makes the division exact, so that the cast is the only rounding.
WITH sales AS (
    SELECT
        customer_segment,
        count(DISTINCT customer_id) AS customers,
        count(order_id) AS orders,
        sum(revenue) AS revenue
    FROM IDENTIFIER(:enriched)
    GROUP BY ALL
)
SELECT
    *,
    CAST(try_divide(revenue - try_mod(revenue, customers * 0.001), customers) AS DECIMAL(28, 2))
        AS revenue_per_customer
FROM sales
ORDER BY revenue DESC NULLS LAST, customer_segment
