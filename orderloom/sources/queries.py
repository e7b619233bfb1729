"""Queries that load orders from the CSV exports and warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import output_path, scratch_path
from orderloom.sources import shop
from orderloom.sources.csv_load import load_orders
