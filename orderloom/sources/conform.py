"""Conform orders from any source to the fifteen-column order schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom.functions.csv_text import NULL_MARKERS, parse_value
from orderloom.schema import ORDER_COLUMNS, ORDER_TYPES


def conform_orders(df: DataFrame, null_markers: Sequence[str] = ()) -> DataFrame:
    """Cast the order columns by name and select them first; extra columns follow unchanged.

    Date strings must be ``yyyy-MM-dd``, and numeric strings plain decimals. Values that cannot be
    cast become null, as do strings listed in ``null_markers``.

    Raises:
        ValueError: if an order column is missing.
    """
    missing = [name for name in ORDER_COLUMNS if name not in df.columns]
    if missing:
        raise ValueError(f"The orders lack these columns: {', '.join(missing)}")

    def cast_column(name: str) -> Column:
        if df.schema[name].dataType == StringType():
            return parse_value(F.col(name), ORDER_TYPES[name], null_markers).alias(name)
        return F.col(name).try_cast(ORDER_TYPES[name]).alias(name)

    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name not in ORDER_COLUMNS
    ]
    return df.select(*map(cast_column, ORDER_COLUMNS), *extra_columns)


def read_orders_csv(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Lazily read well-formed CSV files that share the same header, for ad hoc analysis.

    A file with a different header fails the job instead of being misread. For exports that may be
    malformed, use :mod:`orderloom.sources.csv_orders`, which accounts for every line.

    Args:
        multi_line: allow line breaks in quoted fields; each file is then read by a single task.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )
    return conform_orders(raw_df, null_markers)
