"""Readers for the corpus tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.shop import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dense vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
