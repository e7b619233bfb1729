"""DuckDB reference queries that compute the expected refresh results for the tests."""

from orderloom.functions.duckdb_sql import (
    HEADLINE_METRICS,
    enriched,
    lower_ascii,
    total,
)
from orderloom.reports.duckdb_sql import build_results_sql
from orderloom.sources.duckdb_sql import (
    EXPORTED_ORDERS,
    NULL_MARKERS,
    ORDERS_CSV_LOAD,
    PARSED_LINES,
    REQUIRED_NAMES,
)

_LATEST_EXPORT_CTE = f"WITH newest AS MATERIALIZED {enriched(f'({ORDERS_CSV_LOAD})')}"
_RESULTS = build_results_sql("newest")
_CONTROL_COLUMNS = {
    "kpis": "total_revenue",
    "returns": "total_returns",
    "top_products": "net_revenue",
}

FULL_REFRESH = _LATEST_EXPORT_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS result, count(*) AS row_count,
        {total(_CONTROL_COLUMNS.get(name, "revenue"))} AS control_total
    FROM ({sql})""" for name, sql in _RESULTS.items())

NAMED_TABLE_REFRESH = f"""{_LATEST_EXPORT_CTE}, lines AS MATERIALIZED (
    SELECT file_id, line_no, fields, [{lower_ascii("name")} FOR name IN names] AS lowered
    FROM {PARSED_LINES}
    WHERE accepted AND export_date = (SELECT max(export_date) FROM order_exports)
), extras AS (
    SELECT unnest(lowered) AS column_name FROM lines
    EXCEPT
    SELECT unnest({REQUIRED_NAMES}
        || ['', 'file_id', 'line_no', 'revenue', 'net_revenue', 'is_returned', 'month'])
), cells AS (
    SELECT column_name, fields[list_position(lowered, column_name)] AS field, revenue, net_revenue
    FROM newest JOIN lines USING (file_id, line_no), extras
)
SELECT column_name, CASE WHEN field NOT IN {NULL_MARKERS} THEN field END AS value,
    count(*) AS n_rows, {total("revenue")} AS revenue, {total("net_revenue")} AS net_revenue
FROM cells GROUP BY ALL"""

REFRESH_RESTART = _LATEST_EXPORT_CTE + _RESULTS["monthly"]

EXPORT_SERIES_RELOAD = f"""
SELECT export_date, count(line_no) AS loaded_rows, {HEADLINE_METRICS}
FROM (SELECT DISTINCT export_date FROM order_exports)
LEFT JOIN {enriched(EXPORTED_ORDERS)} USING (export_date)
GROUP BY ALL"""
