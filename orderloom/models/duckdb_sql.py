"""DuckDB reference queries used by the tests to verify models that have an exact solution."""

from orderloom.functions.duckdb_sql import ENRICHED

SMOOTHED_PRODUCT_DEMAND = """
WITH sales AS (
    SELECT product_id, year(date) * 12 + month(date) AS month_no, sum(units)::BIGINT AS units
    FROM shop_orders WHERE product_id IS NOT NULL AND date IS NOT NULL AND units > 0 GROUP BY ALL
), calendar AS (
    SELECT product_id,
        unnest(generate_series(min(month_no), (SELECT max(month_no) FROM sales))) AS month_no
    FROM sales GROUP BY product_id
)
SELECT product_id, len(series)::INTEGER AS months, series[-1] AS last_units,
    list_reduce(series::DOUBLE[], lambda level, units: 0.3 * units + 0.7 * level) AS demand_level
FROM (
    SELECT product_id, list(coalesce(units, 0) ORDER BY month_no) AS series
    FROM calendar LEFT JOIN sales USING (product_id, month_no) GROUP BY ALL
)"""

DISCOUNT_RESPONSE = """
SELECT category, customer_segment, n_rows,
    CASE WHEN discounts < 2 THEN NULL WHEN abs(COLUMNS('intercept|slope|r_squared')) < 1e-9 THEN 0
        ELSE COLUMNS('intercept|slope|r_squared') END
FROM (
    SELECT category, customer_segment, count(*) AS n_rows, count(DISTINCT discount) AS discounts,
        regr_intercept(units, discount) AS intercept, regr_slope(units, discount) AS slope,
        if(count(DISTINCT units) > 1, corr(units, discount) ** 2, NULL) AS r_squared
    FROM shop_orders WHERE units > 0 AND discount BETWEEN 0 AND 1 GROUP BY ALL
)"""

SMOOTHED_RETURN_RATES = f"""
WITH products AS (
    SELECT product_name, category, count(*) AS n, sum(is_returned)::BIGINT AS k,
        sum(k) OVER (PARTITION BY category) / sum(n) OVER (PARTITION BY category) AS p
    FROM {ENRICHED} GROUP BY product_name, category
), fits AS (
    SELECT category, w, sum(CASE WHEN p IN (0, 1) THEN 0 ELSE
        lgamma(k + w * p) + lgamma(n - k + w * (1 - p)) - lgamma(n + w)
        - lgamma(w * p) - lgamma(w * (1 - p)) + lgamma(w) END) AS fit
    FROM (SELECT *, 1 << unnest(range(11)) AS w FROM products) GROUP BY ALL
), weights AS (
    SELECT category AS of_category, min(w)::INTEGER AS w
    FROM (FROM fits QUALIFY fit >= max(fit) OVER (PARTITION BY category) - 0.001) GROUP BY ALL
)
SELECT product_name, category, n AS n_rows, k AS total_returns, w AS prior_weight,
    100 * (k + w * p) / (n + w) AS smoothed_rate_pct
FROM products JOIN weights ON category IS NOT DISTINCT FROM of_category"""
