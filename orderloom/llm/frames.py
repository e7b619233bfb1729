"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import text_or_empty
from orderloom.scratch import scratch_path, scratch_scope

MAX_BROADCAST_ROWS = 500_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a composite document key (``id``, ``text_key``) that handles null or duplicate ids."""
    return {"id": F.col(id_col), "text_key": F.xxhash64(text_or_empty(text_col))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def join_as_struct(
    left: DataFrame,
    right: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join ``right`` to ``left`` as one struct column; return the result and that column's name.

    ``join_keys`` maps columns of ``right`` to expressions over ``left``. The join is null-safe.
    """
    struct_col = unique_column_name(left, "attached")
    condition = [
        expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in join_keys.items()
    ]
    return (
        left.join(right.select(F.struct("*").alias(struct_col)), condition, how),
        struct_col,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows, otherwise a sort-merge join.

    ``df`` should be materialized and have only a few fixed-width columns.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to a scratch table and delete its intermediate tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
