"""Enriched orders stored as a Parquet table partitioned by month, readable by any engine."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.operators.enrich import enrich, enriched_schema
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sinks.tables import check_replaceable, empty_table, read_table, replacing

STORE_SCHEMA = enriched_schema(ORDER_SCHEMA)

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _build_partitioned_writer(
    orders: DataFrame, overwrite_mode: str
) -> DataFrameWriter:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    enriched = enrich(orders.select(*ORDER_COLUMNS)).hint("rebalance", "month")
    writer = enriched.write.partitionBy("month").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.mode("overwrite")


def get_distinct_months(orders: DataFrame) -> set[str | None]:
    """Return the distinct months in ``orders``, with None for orders that have a null date."""
    return {row.month for row in enrich(orders).select("month").distinct().collect()}


class MonthStore:
    """A month-partitioned orders table. Months are ``yyyy-MM`` strings, or None for null dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace_all(self, orders: DataFrame) -> None:
        """Overwrite the entire table with ``orders``."""
        with replacing(self.spark, self.path):
            _build_partitioned_writer(orders, "static").parquet(self.path)

    def replace_months(self, orders: DataFrame) -> None:
        """Overwrite the month partitions present in ``orders``, leaving the others untouched."""
        check_replaceable(self.spark, self.path)
        _build_partitioned_writer(orders, "dynamic").parquet(self.path)

    def empty_month(self, month: str | None) -> None:
        """Truncate the partition of a month that no longer has any orders."""
        check_replaceable(self.spark, self.path)
        empty_df = empty_table(self.spark, STORE_SCHEMA).drop("month")
        empty_df.write.parquet(
            f"{self.path}/month={month or _NULL_PARTITION}", mode="overwrite"
        )

    def dated_months(self) -> list[str]:
        """List the non-null month partitions chronologically, using only directory names."""
        partition_paths = filesystem.glob(self.spark, f"{self.path}/month=*")
        return sorted(
            {path.rpartition("=")[2] for path in partition_paths} - {_NULL_PARTITION}
        )

    def read(self, months: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given months using partition pruning."""
        df = read_table(self.spark, self.path, STORE_SCHEMA)
        if months is None:
            return df
        month_col = F.col("month")
        month_filter = month_col.isin([month for month in months if month is not None])
        return df.filter(
            month_filter | month_col.isNull() if None in months else month_filter
        )
