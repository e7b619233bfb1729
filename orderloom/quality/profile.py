"""Column profiling: null count, cardinality, range and most frequent value."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    is_not_null = value.isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-count).alias("rarity"), value))
    )
    histogram = df.groupBy(F.col(column).alias("value")).count()
    return histogram.agg(
        F.lit(column).alias("column_name"),
        F.zeroifnull(F.max(F.when(~is_not_null, count))).alias("null_rows"),
        F.count(value).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        most_frequent["value"].cast("string").alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column.

    Values are compared in their native type, then cast to strings. Each column is scanned and
    aggregated separately, which reads a columnar table only once and keeps shuffled rows narrow.
    """
    return reduce(
        DataFrame.union, [_profile_column(df, column) for column in df.columns]
    )
