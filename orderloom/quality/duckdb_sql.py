"""DuckDB SQL equivalents of the data quality checks, used as reference queries in tests."""

from orderloom.functions.duckdb_sql import (
    ENRICHED,
    ORDER_COLUMNS_SQL,
    enriched,
    lower_key,
    sum_or_zero,
    upper_key,
)
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.duckdb_sql import (
    EXPORTED_ORDERS,
    TYPE_FORMATS,
    NULL_MARKERS,
    PARSED_LINES,
    REQUIRED_NAMES,
    raw_field,
    typed_field,
)

DUPLICATE_ORDER_IDS = """
SELECT order_id, count(*) AS n_rows FROM shop_orders
WHERE order_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1"""

ORDERS_KEYED_LOAD = f"""
SELECT {ORDER_COLUMNS_SQL},
    if(count(order_id) OVER (PARTITION BY order_id) > 1, 'conflict', 'stored') AS outcome, copies
FROM (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL)"""

ORDER_VALUE_CHECKS = """
SELECT *, concat_ws(',',
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(date IS NOT NULL, NULL, 'date'),
    if(units > 0, NULL, 'units'),
    if(unit_price > 0, NULL, 'unit_price'),
    if(discount BETWEEN 0 AND 1, NULL, 'discount'),
    if(shipping_cost >= 0, NULL, 'shipping_cost'),
    if(returned IN ('Yes', 'No'), NULL, 'returned')) AS failed_checks
FROM shop_orders WHERE failed_checks <> ''"""

_MEDIAN_PRICES = """(
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM shop_orders WHERE unit_price > 0 GROUP BY ALL
)"""
_IS_OUTLIER = "unit_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)"

PRICE_OUTLIERS = f"""
SELECT order_id, date, product_id, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM shop_orders JOIN {_MEDIAN_PRICES} USING (product_id) WHERE {_IS_OUTLIER}"""

DOUBTFUL_REVENUE = f"""
SELECT month, {sum_or_zero("revenue")} AS reported_revenue,
    {sum_or_zero("if(verdict = 'invalid', revenue, 0)")} AS invalid_revenue,
    {sum_or_zero("if(verdict = 'mispriced', revenue, 0)")} AS mispriced_revenue,
    {sum_or_zero("if(verdict = 'repeated', revenue, 0)")} AS repeated_revenue,
    {sum_or_zero("if(verdict = 'sound', revenue, 0)")} AS sound_revenue
FROM (
    SELECT month, revenue, CASE
        WHEN (order_id IS NOT NULL AND date IS NOT NULL AND units > 0 AND unit_price > 0
            AND discount BETWEEN 0 AND 1 AND shipping_cost >= 0 AND returned IN ('Yes', 'No'))
            IS NOT TRUE THEN 'invalid'
        WHEN {_IS_OUTLIER} THEN 'mispriced'
        WHEN row_number() OVER (PARTITION BY {ORDER_COLUMNS_SQL}) > 1 THEN 'repeated'
        ELSE 'sound' END AS verdict
    FROM {ENRICHED} LEFT JOIN {_MEDIAN_PRICES} USING (product_id)
)
GROUP BY month"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(value) AS null_rows,
        count(DISTINCT value) AS distinct_values,
        min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value,
        first(value ORDER BY n DESC, value)::VARCHAR AS top_value, coalesce(max(n), 0) AS top_rows
    FROM (
        SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS n FROM shop_orders
    )""" for column in ORDER_COLUMNS)

LABEL_CLEANUP = f"""
SELECT column_name, raw_value,
    first_value(raw_value) OVER (
        PARTITION BY column_name, {lower_key("raw_value")} ORDER BY count(*) DESC, raw_value
    ) AS standard_value,
    count(*) AS n_rows
FROM shop_orders UNPIVOT (raw_value FOR column_name IN (customer_segment, category, region, city))
GROUP BY column_name, raw_value"""

CATALOG_CONFORMANCE = """
SELECT o.product_id, if(c.product_id IS NULL, 'unlisted', 'listed') AS status,
    count(*) AS order_rows,
    CASE WHEN c.product_id IS NOT NULL THEN count(*) FILTER (
        o.product_name IS DISTINCT FROM c.product_name
    ) END AS name_mismatches,
    CASE WHEN c.product_id IS NOT NULL THEN count(*) FILTER (
        o.category IS DISTINCT FROM c.category OR o.sub_category IS DISTINCT FROM c.sub_category
    ) END AS category_mismatches
FROM shop_orders o LEFT JOIN product_catalog c ON o.product_id = c.product_id
GROUP BY o.product_id, c.product_id
UNION ALL
SELECT product_id, 'unsold', 0, NULL, NULL
FROM product_catalog ANTI JOIN shop_orders USING (product_id)"""

RETURNS_LOG_RECONCILIATION = f"""
WITH known AS (
    SELECT {upper_key("order_id")} AS id, bool_or(returned IS NOT DISTINCT FROM 'Yes') AS flagged
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_changes) GROUP BY ALL
), logged AS (
    SELECT {upper_key("order_id")} AS id, count(*) AS n,
        sum(units_returned)::BIGINT AS units_returned, min(logged_at) AS first_logged_at
    FROM returns_log GROUP BY ALL
)
SELECT id AS order_id,
    CASE WHEN flagged IS NULL THEN 'unknown_order' WHEN NOT flagged THEN 'not_flagged'
        WHEN n > 0 THEN 'matched' ELSE 'not_logged' END AS status,
    coalesce(n, 0) AS entries, units_returned, first_logged_at
FROM known FULL JOIN logged USING (id)
WHERE id <> '' AND (flagged OR n > 0)"""

RETURNS_LOG_AUDIT = f"""
WITH known AS (
    SELECT {upper_key("order_id")} AS id, min(date) AS ordered_on, max(units) AS units
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_changes) GROUP BY ALL
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id) AS turn
    FROM (SELECT *, nullif({upper_key("order_id")}, '') AS id FROM returns_log)
)
SELECT entry_id, order_id, logged_at, units_returned, concat_ws(',',
    if(entries.id IS NULL OR logged_at IS NULL OR units_returned IS NULL, 'incomplete', NULL),
    if(entries.id IS NOT NULL AND known.id IS NULL, 'unknown_order', NULL),
    if(logged_at < ordered_on, 'before_order', NULL),
    if(units_returned > units, 'too_many_units', NULL),
    if(entries.id IS NOT NULL AND turn > 1, 'logged_again', NULL)) AS flaws
FROM entries LEFT JOIN known ON entries.id = known.id WHERE flaws <> ''"""

EXPORT_FILE_CHECK = f"""
SELECT export_date, file_id, accepted,
    coalesce(array_to_string(list_sort(
        [name FOR name IN {REQUIRED_NAMES} IF name NOT IN names]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN names IF name NOT IN {REQUIRED_NAMES}])), ','), '') AS extra_columns,
    count(*) FILTER (is_data) AS data_lines,
    CASE WHEN accepted THEN count(*) FILTER (is_data AND malformed) END AS malformed_lines
FROM {PARSED_LINES} GROUP BY export_date, file_id, accepted, names"""

_BAD_VALUES = " ".join(
    f"""
    UNION ALL
    SELECT file_id, line_no, '{column}', export_date, 'bad_value', {raw_field(column)} FROM lines
    WHERE accepted AND NOT malformed
        AND {raw_field(column)} NOT IN {NULL_MARKERS} AND {typed_field(column)} IS NULL"""
    for column in TYPE_FORMATS
)

EXPORT_QUARANTINE = f"""
WITH lines AS MATERIALIZED (FROM {PARSED_LINES} WHERE is_data)
SELECT file_id, line_no, '*' AS column_name, export_date,
    if(accepted, 'malformed_line', 'bad_header') AS problem, line_text AS raw_text
FROM lines WHERE malformed OR NOT accepted {_BAD_VALUES}"""

_CHANGED_COLUMNS = ", ".join(
    f"if(older[1].{column} IS DISTINCT FROM newer[1].{column}, '{column}', NULL)"
    for column in ORDER_COLUMNS
)

_EXPORT_RECENCY_CTE = """ages AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date DESC) AS age
    FROM order_exports GROUP BY export_date
)"""

EXPORT_MONTH_CHANGES = f"""
WITH {_EXPORT_RECENCY_CTE}
SELECT month,
    count(order_id) FILTER (age = 1) - count(order_id) FILTER (age = 2) AS orders_change,
    sum(if(age = 1, is_returned, -is_returned))::BIGINT AS returns_change,
    {sum_or_zero("if(age = 2, revenue, 0)")} AS old_revenue,
    {sum_or_zero("if(age = 1, revenue, 0)")} AS new_revenue
FROM {enriched(EXPORTED_ORDERS)} JOIN ages USING (export_date) WHERE age <= 2
GROUP BY month HAVING orders_change <> 0 OR returns_change <> 0 OR old_revenue <> new_revenue"""

_ROW_SET = f"list(DISTINCT struct_pack({ORDER_COLUMNS_SQL}))"

EXPORT_DIFF = f"""
WITH {_EXPORT_RECENCY_CTE}, row_sets AS (
    SELECT order_id,
        coalesce(list_sort({_ROW_SET} FILTER (age = 2)), []) AS older,
        coalesce(list_sort({_ROW_SET} FILTER (age = 1)), []) AS newer
    FROM {EXPORTED_ORDERS} JOIN ages USING (export_date)
    WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
    CASE WHEN len(older) = 0 THEN 'added' WHEN len(newer) = 0 THEN 'removed' ELSE 'changed' END
        AS change,
    len(older) AS old_rows, len(newer) AS new_rows,
    if(old_rows = 1 AND new_rows = 1, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM row_sets WHERE older IS DISTINCT FROM newer"""


def _mode_sql(label: str, key: str) -> str:
    return f"""(
        SELECT s.{label} FROM shop_orders s WHERE s.{key} = o.{key} AND s.{label} IS NOT NULL
        GROUP BY s.{label} ORDER BY count(*) DESC, s.{label} LIMIT 1)"""


_FILL_EXPRESSIONS = {
    "customer_segment": """(
        SELECT s.customer_segment FROM shop_orders s
        WHERE o.customer_segment IS NULL AND s.customer_id = o.customer_id AND s.date <= o.date
            AND s.customer_segment IS NOT NULL
        ORDER BY s.date DESC, s.customer_segment LIMIT 1)""",
    **{
        label: f"""coalesce(
            (SELECT c.{label} FROM product_catalog c WHERE c.product_id = o.product_id),
            {_mode_sql(label, "product_id")})"""
        for label in ("product_name", "category", "sub_category")
    },
    "region": _mode_sql("region", "city"),
}
_FILLED_SELECT_LIST = ", ".join(
    f"coalesce({name}, new_{name}) AS {name}" if name in _FILL_EXPRESSIONS else name
    for name in ORDER_COLUMNS
)
_FILLED_COLUMN_NAMES = ", ".join(
    f"if(old.{name} IS NULL AND new_{name} IS NOT NULL, '{name}', NULL)"
    for name in _FILL_EXPRESSIONS
)

ORDERS_GAP_FILL = f"""
SELECT {_FILLED_SELECT_LIST}, concat_ws(',', {_FILLED_COLUMN_NAMES}) AS filled_columns
FROM (
    SELECT *, {", ".join(f"{sql} AS new_{name}" for name, sql in _FILL_EXPRESSIONS.items())}
    FROM shop_orders o
) old"""
