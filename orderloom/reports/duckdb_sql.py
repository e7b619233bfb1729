"""The standard reports restated in DuckDB SQL, for the tests to compare with."""

from orderloom.functions.duckdb_sql import (
    ENRICHED,
    HEADLINE_METRICS,
    NET_REVENUE,
    ORDER_COUNT,
    PRODUCT_SORT_ORDER,
    RETURN_RATE,
    REVENUE,
    UNITS_SOLD,
    band,
    enriched,
    percentage,
    safe_divide,
    total,
    sum_or_zero,
)
from orderloom.sources.duckdb_sql import WAREHOUSE_ORDERS_FLATTEN

_ROW_ORDER = {
    "kpis": "total_orders",
    "monthly": "month NULLS FIRST",
    "by_category": "revenue DESC NULLS LAST, category NULLS FIRST, sub_category NULLS FIRST",
    "by_region": "revenue DESC NULLS LAST, region NULLS FIRST, city NULLS FIRST",
    "by_segment": "revenue DESC NULLS LAST, customer_segment NULLS FIRST",
    "returns": f"return_rate_pct DESC, {PRODUCT_SORT_ORDER}",
    "top_products": f"net_revenue DESC NULLS LAST, {PRODUCT_SORT_ORDER}",
}


def build_results_sql(orders: str) -> dict[str, str]:
    """The SQL of the seven results over a subquery of enriched orders."""
    selections = {
        "kpis": HEADLINE_METRICS,
        "monthly": f"month, {ORDER_COUNT}, {REVENUE}, {NET_REVENUE}, {RETURN_RATE}",
        "by_category": f"category, sub_category, {ORDER_COUNT}, {UNITS_SOLD}, {REVENUE}",
        "by_region": f"region, city, {ORDER_COUNT}, {REVENUE}, {NET_REVENUE}, {RETURN_RATE}",
        "by_segment": f"""customer_segment, count(DISTINCT customer_id) AS customers,
            {ORDER_COUNT}, {REVENUE}""",
        "returns": f"""product_name, category, count(order_id) AS total_orders,
            sum(is_returned)::BIGINT AS total_returns, {RETURN_RATE},
            {total("if(is_returned = 1, revenue, 0)")} AS returned_revenue""",
        "top_products": f"""product_name, category, {UNITS_SOLD},
            {total("revenue")} AS gross_revenue, {NET_REVENUE}""",
    }
    derived = {
        "by_category": f", {percentage('revenue', 'sum(revenue) OVER ()')} AS revenue_share_pct",
        "by_segment": f", {safe_divide('revenue', 'customers', 28)} AS revenue_per_customer",
    }
    return {
        name: f"""
        SELECT * {derived.get(name, "")}
        FROM (SELECT {selection} FROM {orders} GROUP BY ALL)
        {"WHERE total_orders >= 2" if name == "returns" else ""}
        ORDER BY {_ROW_ORDER[name]} {"LIMIT 10" if name == "top_products" else ""}"""
        for name, selection in selections.items()
    }


def _format_thousands(count: str) -> str:
    return f"format('{{:,}}', {count})"


def _format_rupees(amount: str) -> str:
    cents = f"abs({amount} * 100)::HUGEINT"
    half_even = f"({cents} + 49 + {cents} // 100 % 2) // 100"
    return f"'₹' || if({amount} < 0, '-', '') || {_format_thousands(half_even)}"


def _format_percent(value: str) -> str:
    return f"{value}::DOUBLE::VARCHAR || '%'"


_RESULTS = build_results_sql(ENRICHED)

ORDERS_ENRICHED = f"SELECT * FROM {ENRICHED}"
KPIS = _RESULTS["kpis"]
MONTHLY = _RESULTS["monthly"]
BY_CATEGORY = _RESULTS["by_category"]
BY_REGION = _RESULTS["by_region"]
BY_SEGMENT = _RESULTS["by_segment"]
RETURNS = _RESULTS["returns"]
TOP_PRODUCTS = _RESULTS["top_products"]

WAREHOUSE_MONTHLY = build_results_sql(enriched(f"({WAREHOUSE_ORDERS_FLATTEN})"))[
    "monthly"
]

_REVENUE_K = "(revenue * 0.001)::DECIMAL(28,5) AS revenue_k"

MONTHLY_SERIES = f"""
SELECT month, {_REVENUE_K}, (net_revenue * 0.001)::DECIMAL(28,5) AS net_revenue_k
FROM ({MONTHLY}) ORDER BY month NULLS FIRST"""

CATEGORY_SHARE = f"""
SELECT *, {percentage("revenue", "sum(revenue) OVER ()", scale=1)} AS share_pct
FROM (
    SELECT category, {sum_or_zero("revenue")} AS revenue
    FROM {ENRICHED} WHERE category IS NOT NULL GROUP BY ALL
)
ORDER BY revenue, category"""

REGION_TOTALS = f"""
SELECT *, {_REVENUE_K}
FROM (
    SELECT region, {sum_or_zero("revenue")} AS revenue
    FROM {ENRICHED} WHERE region IS NOT NULL GROUP BY ALL
)
ORDER BY revenue, region"""

RETURN_BANDS = f"""
SELECT product_name, category, return_rate_pct, {band("return_rate_pct")} AS band
FROM ({RETURNS}) ORDER BY {_ROW_ORDER["returns"]}"""

RETURN_WATCHLIST = f"{RETURN_BANDS} LIMIT 8"

SEGMENT_SERIES = f"""
SELECT customer_segment, {_REVENUE_K} FROM ({BY_SEGMENT}) ORDER BY {_ROW_ORDER["by_segment"]}"""

MONTH_EXTREMES = f"""
SELECT
    first(month ORDER BY revenue DESC, month NULLS FIRST) AS best_month,
    first(month ORDER BY revenue, month NULLS FIRST) AS worst_month,
    first(month ORDER BY revenue DESC, month) FILTER (month IS NOT NULL) AS best_dated_month,
    first(month ORDER BY revenue, month) FILTER (month IS NOT NULL) AS worst_dated_month
FROM ({MONTHLY}) WHERE revenue IS NOT NULL"""

KPI_TABLE = f"""
SELECT
    unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['Total Orders', 'Unique Customers', 'Total Revenue', 'Net Revenue', 'Avg Discount',
        'Return Rate']) AS metric,
    unnest([{_format_thousands("total_orders")}, {_format_thousands("unique_customers")},
        {_format_rupees("total_revenue")}, {_format_rupees("total_net_revenue")},
        {_format_percent("avg_discount_pct")}, {_format_percent("return_rate_pct")}]) AS value
FROM ({KPIS})"""


def _numbered(name: str) -> str:
    position = f"row_number() OVER (ORDER BY {_ROW_ORDER[name]})"
    return f"(SELECT *, {position} AS n FROM ({_RESULTS[name]}))"


_MONTHLY_CELLS = f"""(
    SELECT n, month, orders::VARCHAR AS orders, {_format_rupees("revenue")} AS revenue,
        {_format_rupees("net_revenue")} AS net_revenue, {_format_percent("return_rate_pct")} AS return_rate_pct
    FROM {_numbered("monthly")})"""
_PRODUCT_CELLS = f"""(
    SELECT n, product_name, category, {_format_thousands("units_sold")} AS units_sold,
        {_format_rupees("gross_revenue")} AS gross_revenue, {_format_rupees("net_revenue")} AS net_revenue
    FROM {_numbered("top_products")})"""
_RETURNS_CELLS = f"""(
    SELECT n, product_name, category, total_orders::VARCHAR AS total_orders,
        total_returns::VARCHAR AS total_returns, {_format_percent("return_rate_pct")} AS return_rate_pct
    FROM {_numbered("returns")})"""

MONTHLY_TABLE = f"SELECT * EXCLUDE (n) FROM {_MONTHLY_CELLS} ORDER BY n"
PRODUCT_TABLE = f"SELECT * EXCLUDE (n) FROM {_PRODUCT_CELLS} ORDER BY n"
RETURNS_TABLE = f"SELECT * EXCLUDE (n) FROM {_RETURNS_CELLS} ORDER BY n"

_LINE = "'| ' || concat_ws(' | ', UNPACK(coalesce(COLUMNS(* EXCLUDE (n)), ''))) || ' |'"

STAKEHOLDER_REPORT = f"""
SELECT 'kpi_table' AS section, n::BIGINT AS line_no, {_LINE} AS line_text
FROM ({KPI_TABLE}) AS cells(n)
UNION ALL SELECT 'monthly_table', n, {_LINE} FROM {_MONTHLY_CELLS}
UNION ALL SELECT 'product_table', n, {_LINE} FROM {_PRODUCT_CELLS}
UNION ALL SELECT 'returns_table', n, {_LINE} FROM {_RETURNS_CELLS}
UNION ALL SELECT 'month_extremes', 1,
    concat('**Best month:** ', best_month, '  |  **Weakest month:** ', worst_month)
FROM ({MONTH_EXTREMES})"""

_COMPACT = {
    "by_category": "EXCLUDE (revenue_share_pct)",
    "by_region": "EXCLUDE (net_revenue)",
    "by_segment": "RENAME (revenue_per_customer AS rev_per_customer)",
    "returns": "EXCLUDE (returned_revenue)",
}

RESULTS_CSV_EXPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS result, n::BIGINT AS row_no, column_name, nullif(cell, '') AS cell_text
    FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (SELECT * {_COMPACT.get(name, "")} FROM {_numbered(name)})
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))"""
    for name in _RESULTS
)

_TWO_KEYS = {
    "kpis": "NULL::VARCHAR, NULL::VARCHAR, *",
    "monthly": "month, NULL::VARCHAR, * EXCLUDE (month)",
    "by_segment": "customer_segment, NULL::VARCHAR, * EXCLUDE (customer_segment)",
}

SQL_SCRIPT_RUN = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS result, key_1, key_2, measure, value::DECIMAL(28,2) AS value
    FROM (FROM (SELECT {_TWO_KEYS.get(name, "*")} FROM ({sql})) AS keyed(key_1, key_2))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (key_1, key_2))))"""
    for name, sql in _RESULTS.items()
)
