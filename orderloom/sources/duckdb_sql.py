"""DuckDB SQL reference implementations of the CSV and warehouse loads, used by the tests."""

from orderloom.functions.duckdb_sql import ORDER_COLUMNS_SQL
from orderloom.schema import ORDER_COLUMNS

NULL_MARKERS = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')"
)
REQUIRED_NAMES = str(list(ORDER_COLUMNS))

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_PLAIN_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"

# Validation regex and SQL type for each non-string column.
TYPE_FORMATS = {
    "date": (r"(\d{3}[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d", "DATE"),
    "units": (r"[+-]?\d+", "BIGINT"),
    "unit_price": (_PLAIN_DECIMAL, "DECIMAL(14,4)"),
    "discount": (_PLAIN_DECIMAL, "DECIMAL(7,6)"),
    "shipping_cost": (_PLAIN_DECIMAL, "DECIMAL(14,4)"),
}


def _split_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '(({_FIELD}),)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({line} || ',', '({_FIELD}),', 1)
    ] END"""


def raw_field(column: str) -> str:
    """Return SQL that extracts an order column's unquoted text from a parsed line."""
    return f"fields[list_position(names, '{column}')]"


def typed_field(column: str) -> str:
    """Return SQL that extracts an order column's typed value from a parsed line."""
    field = raw_field(column)
    if column not in TYPE_FORMATS:
        return f"CASE WHEN {field} NOT IN {NULL_MARKERS} THEN {field} END"
    pattern, sql_type = TYPE_FORMATS[column]
    trimmed = f"trim({field}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


PARSED_LINES = f"""(
    SELECT *,
        line_no <> 1 AND line_text <> '' AS is_data,
        {_split_fields("line_text")} AS fields,
        fields IS NULL OR len(fields) > len(names) AS malformed
    FROM order_exports JOIN (
        SELECT export_date, file_id,
            coalesce({_split_fields("header")}, []) AS names,
            list_sort([name FOR name IN names IF name IN {REQUIRED_NAMES}])
                = list_sort({REQUIRED_NAMES}) AS accepted
        FROM (
            SELECT export_date, file_id,
                max(line_text) FILTER (line_no = 1) AS first_line,
                nullif(regexp_replace(first_line, '^' || chr(65279), ''), '') AS header
            FROM order_exports GROUP BY export_date, file_id
        )
    ) USING (export_date, file_id)
)"""

EXPORTED_ORDERS = f"""(
    SELECT export_date, file_id, line_no,
        {", ".join(f"{typed_field(column)} AS {column}" for column in ORDER_COLUMNS)}
    FROM {PARSED_LINES} WHERE accepted AND is_data AND NOT malformed
)"""

ORDERS_CSV_LOAD = f"""
SELECT file_id, line_no, {ORDER_COLUMNS_SQL} FROM {EXPORTED_ORDERS}
WHERE export_date = (SELECT max(export_date) FROM order_exports)"""

WAREHOUSE_ORDERS_FLATTEN = """
SELECT l_orderkey::VARCHAR AS order_id, o_orderdate::DATE AS date,
    o_custkey::VARCHAR AS customer_id, c_mktsegment AS customer_segment,
    l_partkey::VARCHAR AS product_id, p_name AS product_name, p_type AS category,
    p_brand AS sub_category, r_name AS region, n_name AS city,
    TRY_CAST(trunc(l_quantity) AS BIGINT) AS units,
    TRY_CAST(p_retailprice::VARCHAR AS DECIMAL(14,4)) AS unit_price,
    TRY_CAST(l_discount::VARCHAR AS DECIMAL(7,6)) AS discount,
    TRY_CAST(unit_price * TRY_CAST(l_tax::VARCHAR AS DECIMAL(24,6)) AS DECIMAL(14,4))
        AS shipping_cost,
    if(l_returnflag = 'R', 'Yes', 'No') AS returned
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey"""
