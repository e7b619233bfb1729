"""Building blocks for the DuckDB reference SQL that accompanies each package's queries.

The reference SQL reimplements each exact query, favoring simplicity over scalability, and the
tests compare the Spark results against it. DuckDB divides decimals in floating point, so rounding
is done here on 128-bit integers.
"""

from orderloom.schema import ORDER_COLUMNS

ORDER_COLUMNS_SQL = ", ".join(ORDER_COLUMNS)
PRODUCT_SORT_ORDER = "product_name NULLS FIRST, category NULLS FIRST"

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def _round_quotient(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Round an integer quotient half away from zero and use it as a decimal's unscaled value."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    unscaled = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    scaled = f"TRY_CAST({unscaled} AS DECIMAL({precision},0)) * {10**-scale}"
    return f"({scaled})::DECIMAL({precision},{scale})"


def safe_divide(
    dividend: str, divisor: str, precision: int = 18, scale: int = 2, times: int = 1
) -> str:
    """Compute ``times * dividend / divisor`` as an exactly rounded decimal; null for divisor 0."""

    def to_micros(number: str) -> str:
        return f"(({number})::DECIMAL(30,6) * 1000000)::HUGEINT"

    scaled = f"{to_micros(dividend)} * {times * 10**scale}"
    return _round_quotient(scaled, to_micros(divisor), precision, scale)


def percentage(part: str, whole: str, precision: int = 18, scale: int = 2) -> str:
    """Compute ``part`` as a percentage of ``whole``."""
    return safe_divide(part, whole, precision, scale, times=100)


def rate(part: str, whole: str) -> str:
    """Compute a percentage from 0 to 100."""
    return percentage(part, whole, precision=5)


def total(amount: str) -> str:
    """Sum monetary amounts, returning null if there are no non-null values."""
    return f"sum({amount})::DECIMAL(28,2)"


def sum_or_zero(amount: str) -> str:
    """Sum monetary amounts, returning 0 if there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,2)"


def band(return_rate: str) -> str:
    """Classify a return rate into a severity band."""
    return f"if({return_rate} > 20, 'high', if({return_rate} > 10, 'medium', 'low'))"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, {_UPPER}, {_LOWER})"


def lower_key(text: str) -> str:
    """Trim spaces and lowercase ASCII letters."""
    return f"translate(trim({text}, ' '), {_UPPER}, {_LOWER})"


def upper_key(text: str) -> str:
    """Trim spaces and uppercase ASCII letters."""
    return f"translate(trim({text}, ' '), {_LOWER}, {_UPPER})"


def enriched(orders: str) -> str:
    """Build a subquery that adds the four derived columns to an orders table or subquery."""
    return f"""(
    SELECT * EXCLUDE (gross_e10, net_e10),
        TRY({_round_quotient("gross_e10", "100000000", 18, 2)}) AS revenue,
        TRY({_round_quotient("net_e10", "100000000", 18, 2)}) AS net_revenue,
        if(returned = 'Yes', 1, 0) AS is_returned,
        strftime(date, '%Y-%m') AS month
    FROM (
        SELECT *,
            TRY((unit_price::DECIMAL(24,4) * 10000)::HUGEINT
                * ((1 - discount)::DECIMAL(24,6) * 1000000)::HUGEINT * units) AS gross_e10,
            gross_e10 - (shipping_cost::DECIMAL(24,4) * 10000)::HUGEINT * 1000000 AS net_e10
        FROM {orders}
    )
)"""


ENRICHED = enriched("shop_orders")

ORDER_COUNT = "count(order_id) AS orders"
UNITS_SOLD = "TRY_CAST(sum(units) AS BIGINT) AS units_sold"
REVENUE = f"{total('revenue')} AS revenue"
NET_REVENUE = f"{total('net_revenue')} AS net_revenue"
RETURN_RATE = f"{rate('sum(is_returned)', 'count(is_returned)')} AS return_rate_pct"
HEADLINE_METRICS = f"""
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    {total("revenue")} AS total_revenue,
    {total("net_revenue")} AS total_net_revenue,
    {percentage("sum(discount)", "count(discount)")} AS avg_discount_pct,
    {RETURN_RATE}"""
