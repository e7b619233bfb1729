"""DuckDB SQL reference implementations of the analyses, used to verify results in tests."""

from orderloom.changes.duckdb_sql import ORDERS_MERGE_CHANGES
from orderloom.functions.duckdb_sql import (
    ENRICHED,
    HEADLINE_METRICS,
    NET_REVENUE,
    ORDER_COUNT,
    PRODUCT_SORT_ORDER,
    RETURN_RATE,
    REVENUE,
    band,
    enriched,
    lower_key,
    percentage,
    safe_divide,
    rate,
    total,
    sum_or_zero,
    upper_key,
)

_DATED_ORDERS = f"(FROM {ENRICHED} WHERE date IS NOT NULL)"
_ATTRIBUTABLE_ORDERS = f"(FROM {_DATED_ORDERS} WHERE customer_id IS NOT NULL)"

ENRICHED_MONTH_STORE = f"""
SELECT month, region, {ORDER_COUNT}, {REVENUE}, {NET_REVENUE} FROM {ENRICHED}
WHERE date >= (SELECT date_trunc('quarter', max(date)) FROM shop_orders) GROUP BY ALL"""

KPI_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',',
        if(grouping(month) = 0, 'month', NULL),
        if(grouping(region) = 0, 'region', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(customer_segment) = 0, 'customer_segment', NULL)), ''), 'all') AS level,
    month, region, category, customer_segment, {HEADLINE_METRICS}
FROM {ENRICHED} GROUP BY CUBE (month, region, category, customer_segment) HAVING count(*) > 0"""


def _drilldown_level(depth: int, label_columns: str, partition_columns: str) -> str:
    return f"""
    SELECT {depth} AS depth, *,
        {percentage("revenue", "sum(revenue) OVER siblings")} AS parent_share_pct,
        if(revenue IS NULL, NULL, rank() OVER (siblings ORDER BY revenue DESC NULLS LAST))
            AS sibling_rank
    FROM (SELECT {label_columns}, {REVENUE} FROM {ENRICHED} GROUP BY 1, 2, 3)
        AS nodes(category, sub_category, product_name)
    WINDOW siblings AS (PARTITION BY {partition_columns})"""


CATEGORY_DRILLDOWN = f"""
{_drilldown_level(1, "category, NULL::VARCHAR, NULL::VARCHAR", "sub_category")} UNION ALL
{_drilldown_level(2, "category, sub_category, NULL::VARCHAR", "category")} UNION ALL
{_drilldown_level(3, "category, sub_category, product_name", "category, sub_category")}"""

MONTHLY_GROWTH = f"""
WITH used AS (
    SELECT category, date_trunc('month', date) AS start, revenue FROM {_DATED_ORDERS}
    WHERE category IS NOT NULL
), calendar AS (
    SELECT category, unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH)
        FROM used)) AS start
    FROM (SELECT DISTINCT category FROM used)
), series AS (
    SELECT category, start, {sum_or_zero("revenue")} AS revenue
    FROM calendar LEFT JOIN used USING (category, start) GROUP BY ALL
)
SELECT s.category, strftime(s.start, '%Y-%m') AS month, s.revenue,
    (sum(s.revenue) OVER (PARTITION BY s.category, year(s.start) ORDER BY s.start))::DECIMAL(28,2)
        AS ytd_revenue,
    if(m.revenue > 0, {percentage("s.revenue - m.revenue", "m.revenue")}, NULL) AS mom_pct,
    if(y.revenue > 0, {percentage("s.revenue - y.revenue", "y.revenue")}, NULL) AS yoy_pct
FROM series s
LEFT JOIN series m ON m.category = s.category AND m.start = s.start - INTERVAL 1 MONTH
LEFT JOIN series y ON y.category = s.category AND y.start = s.start - INTERVAL 1 YEAR"""

DAILY_CITY_TREND = f"""
SELECT region, city, date, revenue,
    (sum(revenue) OVER one_week)::DECIMAL(28,2) AS revenue_7d,
    (sum(revenue) OVER four_weeks)::DECIMAL(28,2) AS revenue_28d,
    {rate("sum(k) OVER four_weeks", "sum(n) OVER four_weeks")} AS return_rate_28d_pct
FROM (
    SELECT region, city, date, {REVENUE}, sum(is_returned) AS k, count(*) AS n
    FROM {_DATED_ORDERS} GROUP BY ALL
)
WINDOW one_week AS (PARTITION BY region, city ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY region, city ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)"""

REGIONAL_VOLUME_ALERTS = f"""
WITH used AS (
    SELECT region, date, count(*) AS n FROM shop_orders
    WHERE region IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT region, unnest(generate_series(
        min(date) + 56, (SELECT max(date) FROM used), INTERVAL 1 DAY))::DATE AS day
    FROM used GROUP BY region
), counted AS (
    SELECT days.region, day, coalesce(sum(n) FILTER (date = day), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (date < day), 0) AS earlier
    FROM days JOIN used ON used.region = days.region
        AND date BETWEEN day - 56 AND day AND (day - date) % 7 = 0
    GROUP BY ALL
)
SELECT region, day AS date, n_rows, {safe_divide("earlier", "8")} AS usual_rows,
    if(n_rows > earlier / 8, 'surge', 'drop') AS direction,
    {safe_divide("8 * n_rows - earlier", "8")} AS gap_rows
FROM counted
WHERE n_rows > earlier / 4 OR n_rows < earlier / 16"""

REVENUE_WATERFALL = f"""
SELECT month, region, {total("listed")} AS list_value, {total("listed - revenue")} AS discounts,
    {total("revenue::DECIMAL(28,2) - net_revenue")} AS shipping,
    {sum_or_zero("is_returned * revenue::DECIMAL(28,2)")} AS returned_revenue,
    (list_value - discounts - shipping - returned_revenue)::DECIMAL(28,2) AS kept_revenue,
    count(*) FILTER (net_revenue < 0) AS loss_rows
FROM (
    SELECT *, TRY_CAST(units * unit_price AS DECIMAL(18,2))::DECIMAL(28,2) AS listed FROM {ENRICHED}
)
WHERE COLUMNS(['units', 'unit_price', 'discount', 'shipping_cost']) IS NOT NULL
GROUP BY month, region"""

DISCOUNT_PERFORMANCE = f"""
SELECT category,
    if(discount BETWEEN 0 AND 1, floor(discount * 20) * 5, NULL)::INTEGER AS discount_from_pct,
    {ORDER_COUNT}, {safe_divide("sum(units)", "count(units)")} AS avg_units, {REVENUE}, {RETURN_RATE}
FROM {ENRICHED} GROUP BY ALL"""

REVENUE_BRIDGE = f"""
WITH sales AS (
    SELECT product_name, category, year(date)::INTEGER AS year, sum(units) AS u, sum(revenue) AS r
    FROM {_DATED_ORDERS} WHERE revenue IS NOT NULL AND units > 0 GROUP BY ALL
), compared AS (
    SELECT coalesce(a.category, b.category) AS category, coalesce(a.year, b.year + 1) AS year,
        a.r AS r1, b.r AS r0, {safe_divide("(a.u - b.u)::DECIMAL(38,0) * b.r", "b.u", 28)} AS volume
    FROM sales a FULL JOIN sales b ON a.year = b.year + 1
        AND a.product_name IS NOT DISTINCT FROM b.product_name
        AND a.category IS NOT DISTINCT FROM b.category
)
SELECT category, year, {sum_or_zero("volume")} AS volume_effect,
    ({sum_or_zero("r1 - r0")} - volume_effect)::DECIMAL(28,2) AS price_effect,
    {sum_or_zero("if(r0 IS NULL, r1, 0)")} AS new_effect,
    {sum_or_zero("if(r1 IS NULL, -r0, 0)")} AS lost_effect,
    (volume_effect + price_effect + new_effect + lost_effect)::DECIMAL(28,2) AS revenue_change
FROM compared
WHERE year > (SELECT min(year) FROM sales) AND year <= (SELECT max(year) FROM sales)
GROUP BY category, year"""

REGIONAL_TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region, start ORDER BY net_revenue DESC NULLS LAST, {PRODUCT_SORT_ORDER}) AS place
    FROM (
        SELECT region, date_trunc('month', date) AS start, product_name, category, {NET_REVENUE}
        FROM {_DATED_ORDERS} WHERE region IS NOT NULL GROUP BY ALL
    )
)
SELECT a.region, strftime(a.start, '%Y-%m') AS month, a.place::INTEGER AS position,
    a.product_name, a.category, a.net_revenue, b.place AS previous_position
FROM ranked a LEFT JOIN ranked b ON b.region = a.region AND b.start = a.start - INTERVAL 1 MONTH
    AND a.product_name IS NOT DISTINCT FROM b.product_name
    AND a.category IS NOT DISTINCT FROM b.category
WHERE a.place <= 10"""

PRODUCT_REVENUE_CONCENTRATION = f"""
SELECT product_name, category, position, revenue, {rate("so_far", "whole")} AS cumulative_share_pct,
    CASE WHEN so_far - revenue < whole * 0.8 THEN 'A' WHEN so_far - revenue < whole * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS so_far,
        sum(revenue) OVER () AS whole
    FROM (SELECT product_name, category, {REVENUE} FROM {ENRICHED} GROUP BY ALL)
    WHERE revenue > 0
    WINDOW ranking AS (ORDER BY revenue DESC, {PRODUCT_SORT_ORDER})
)"""

PRODUCT_PRICE_HISTORY = """
WITH day_prices AS (
    SELECT product_id, date, unit_price FROM shop_orders
    WHERE product_id IS NOT NULL AND date IS NOT NULL AND unit_price > 0
    GROUP BY product_id, date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY date) AS run
    FROM day_prices
)
SELECT product_id, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to,
    unit_price, count(*) AS selling_days
FROM runs GROUP BY product_id, unit_price, run"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT product_id, product_name, category FROM shop_orders WHERE product_id IS NOT NULL
), reach(product_id, other) AS (
    SELECT product_id, product_id FROM listings
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN listings a ON a.product_id = other
    JOIN listings b USING (product_name, category)
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

CUSTOMER_VALUE = f"""
SELECT customer_id, min(date) AS first_date, max(date) AS last_date,
    {ORDER_COUNT}, {REVENUE}, {NET_REVENUE}, {RETURN_RATE},
    first(customer_segment ORDER BY date DESC, customer_segment)
        FILTER (date IS NOT NULL AND customer_segment IS NOT NULL) AS latest_segment
FROM {ENRICHED} WHERE customer_id IS NOT NULL GROUP BY ALL"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(date)) OVER () - max(date))::INTEGER AS recency_days,
        count(DISTINCT date) AS order_days, {sum_or_zero("revenue")} AS revenue
    FROM {_ATTRIBUTABLE_ORDERS} GROUP BY customer_id
)"""

COHORT_RETENTION = f"""
WITH used AS (SELECT *, min(date) OVER (PARTITION BY customer_id) AS began FROM {_ATTRIBUTABLE_ORDERS}),
activity AS (
    SELECT strftime(began, '%Y-%m') AS cohort_month,
        date_diff('month', began, date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS customers, {REVENUE}
    FROM used GROUP BY ALL
)
SELECT cohort_month, a.months_since, a.customers,
    {rate("a.customers", "b.customers")} AS retention_pct, a.revenue
FROM activity a JOIN activity b USING (cohort_month) WHERE b.months_since = 0"""

CUSTOMER_FLOWS = f"""
WITH active AS (
    SELECT *, start = min(start) OVER (PARTITION BY customer_id) AS is_first
    FROM (SELECT DISTINCT customer_id, date_trunc('month', date) AS start FROM {_ATTRIBUTABLE_ORDERS})
)
SELECT strftime(coalesce(a.start, b.start + INTERVAL 1 MONTH), '%Y-%m') AS month,
    count(*) FILTER (a.is_first) AS new,
    count(*) FILTER (a.start IS NOT NULL AND b.start IS NOT NULL) AS retained,
    count(*) FILTER (NOT a.is_first AND b.start IS NULL) AS won_back,
    count(*) FILTER (a.start IS NULL) AS lapsed
FROM active a FULL JOIN (FROM active WHERE start < (SELECT max(start) FROM active)) b
    ON a.customer_id = b.customer_id AND a.start = b.start + INTERVAL 1 MONTH
GROUP BY ALL"""

SEGMENT_MOVES = f"""
WITH main_segments AS (
    SELECT customer_id, month, customer_segment AS to_segment FROM {_ATTRIBUTABLE_ORDERS}
    WHERE customer_segment IS NOT NULL GROUP BY customer_id, month, customer_segment
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month ORDER BY count(*) DESC, customer_segment) = 1
)
SELECT month, from_segment, to_segment, count(*) AS customers
FROM (
    SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY month) AS from_segment
    FROM main_segments
)
WHERE from_segment <> to_segment GROUP BY ALL"""

RETURN_REASONS = f"""
SELECT category, reason, count(*) AS entries, sum(units_returned)::BIGINT AS units_returned,
    (list(delay ORDER BY delay) FILTER (delay >= 0))[(count(*) FILTER (delay >= 0) + 1) // 2]
        AS median_days
FROM (
    SELECT category, nullif({lower_key("reason")}, '') AS reason, units_returned,
        (logged_at::DATE - ordered_on)::INTEGER AS delay
    FROM returns_log JOIN (
        SELECT {upper_key("order_id")} AS id, min(date) AS ordered_on, min(category) AS category
        FROM shop_orders GROUP BY ALL
    ) ON id = {upper_key("order_id")}
)
GROUP BY ALL"""

_SHARES_BY_AGE = ", ".join(
    f"""if(max(ordered_on) + {age} <= (SELECT max(logged_at)::DATE FROM returns_log),
        {rate(f"count(*) FILTER (back_on - ordered_on BETWEEN 0 AND {age})", "count(*)")}, NULL)
        AS returned_{age}d_pct""" for age in (7, 14, 30)
)

RETURN_MATURITY = f"""
SELECT strftime(ordered_on, '%Y-%m') AS month, count(*) AS orders, {_SHARES_BY_AGE}
FROM (SELECT {upper_key("order_id")} AS id, min(date) AS ordered_on FROM shop_orders GROUP BY ALL),
LATERAL (
    SELECT min(logged_at)::DATE AS back_on
    FROM returns_log WHERE {upper_key("order_id")} = id AND logged_at::DATE >= ordered_on
)
WHERE id <> '' AND ordered_on IS NOT NULL GROUP BY month"""

RETURN_BAND_CHANGES = f"""
WITH rated AS (
    SELECT *, {band("return_rate_pct")} AS band
    FROM (
        SELECT product_name, category, month, count(order_id) AS total_orders, {RETURN_RATE}
        FROM {_DATED_ORDERS} GROUP BY ALL
    )
    WHERE total_orders >= 2
)
SELECT a.*, b.return_rate_pct AS previous_rate_pct, b.band AS previous_band
FROM rated a JOIN rated b ON a.month = strftime((b.month || '-01')::DATE + 31, '%Y-%m')
    AND a.product_name IS NOT DISTINCT FROM b.product_name
    AND a.category IS NOT DISTINCT FROM b.category
WHERE a.band <> b.band"""

REORDER_AFTER_RETURN = f"""
SELECT month, had_return, count(*) AS visits, count(*) FILTER (gap <= 90) AS reorders,
    {rate("reorders", "visits")} AS reorder_rate_pct,
    {safe_divide("sum(gap) FILTER (gap <= 90)", "reorders", precision=5)} AS avg_gap_days
FROM (
    SELECT month, max(is_returned) = 1 AS had_return, max(date) OVER () - date AS age,
        lead(date) OVER (PARTITION BY customer_id ORDER BY date) - date AS gap
    FROM {_ATTRIBUTABLE_ORDERS} GROUP BY customer_id, date, month
)
WHERE age >= 90 GROUP BY month, had_return"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own
    FROM (SELECT DISTINCT customer_id, date, city, product_id FROM shop_orders)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    a.own AS baskets_a, b.own AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, date, city)) FROM members) / (a.own * b.own)
        AS lift
FROM members a JOIN members b USING (customer_id, date, city)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own HAVING count(*) >= 2"""

FREQUENT_SUB_CATEGORY_SETS = f"""
WITH RECURSIVE bought AS (
    SELECT *, count(DISTINCT customer_id) OVER () AS everyone
    FROM (SELECT DISTINCT customer_id, sub_category FROM shop_orders) WHERE COLUMNS(*) IS NOT NULL
), supported AS (
    SELECT DISTINCT customer_id, everyone, []::VARCHAR[] AS items FROM bought
    UNION ALL
    SELECT customer_id, everyone, list_append(items, sub_category)
    FROM supported JOIN bought USING (customer_id, everyone)
    WHERE len(items) = 0 OR sub_category > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, sub_category) >= 3 * everyone
)
SELECT array_to_string(items, ' + ') AS sub_categories, len(items)::INTEGER AS set_size,
    count(*) AS customers, {rate("count(*)", "everyone")} AS support_pct
FROM supported WHERE len(items) > 0 GROUP BY items, everyone"""

REFUND_LEDGER = f"""
WITH sales AS (
    SELECT {upper_key("order_id")} AS id, month, units::HUGEINT AS units,
        (revenue::DECIMAL(24,2) * 100)::HUGEINT AS paise
    FROM {enriched(f"({ORDERS_MERGE_CHANGES})")}
    WHERE units > 0 AND revenue >= 0 AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revenue, units, date NULLS LAST) = 1
), so_far AS (
    SELECT entry_id, id, month, logged_at, least(sum(units_returned) OVER turns, units) AS back,
        (2 * paise * back + units) // (2 * units) AS paid
    FROM returns_log JOIN sales ON {upper_key("order_id")} = id
    WHERE units_returned > 0 AND logged_at IS NOT NULL
    WINDOW turns AS (PARTITION BY id ORDER BY logged_at, entry_id)
)
SELECT entry_id, id AS order_id, month AS order_month, strftime(logged_at, '%Y-%m') AS refund_month,
    (back - lag(back, 1, 0) OVER turns)::BIGINT AS units_refunded,
    ((paid - lag(paid, 1, 0) OVER turns)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS refund
FROM so_far
WINDOW turns AS (PARTITION BY id ORDER BY logged_at, entry_id)"""
