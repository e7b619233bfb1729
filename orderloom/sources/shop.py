"""Readers for the shop's tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import schema
from orderloom.operators.enrich import enrich


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, denormalised orders table. Each row is one order of one product."""
    return spark.read.schema(schema.ORDER_SCHEMA).parquet(
        table_path(data_dir, "shop_orders")
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders and add revenue, net revenue, return flag and month columns."""
    return enrich(orders(spark, data_dir))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes to apply to the orders table."""
    return spark.read.schema(schema.CHANGE_SCHEMA).parquet(
        table_path(data_dir, "order_changes")
    )


def returns_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained log of returned goods."""
    return spark.read.schema(schema.RETURNS_LOG_SCHEMA).parquet(
        table_path(data_dir, "returns_log")
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's product catalog, with one row per product id."""
    return spark.read.schema(schema.CATALOG_SCHEMA).parquet(
        table_path(data_dir, "product_catalog")
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, with one row per line of each file."""
    path = table_path(data_dir, "order_exports")
    return spark.read.schema(schema.EXPORT_LINE_SCHEMA).parquet(path)
