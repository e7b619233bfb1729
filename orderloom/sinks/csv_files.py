"""CSV exports that preserve row order and cell values on a round trip.

An export is a directory of part files, each with a header. Reading them in filename order gives
the rows in their original order; a small result is a single file.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import map_concurrently
from orderloom.operators.ordering import with_position
from orderloom.sinks.tables import replacing

# Escape quotes by doubling, not with backslashes; preserve surrounding whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV, preserving row order and overwriting any export at ``path``."""
    with replacing(rows.sparkSession, path):
        rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def export_results(results: Mapping[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Export each result to its own subdirectory of ``output_dir``; return the paths by name."""
    paths = {name: f"{output_dir}/{name}" for name in results}
    spark = SparkSession.active()
    map_concurrently(spark, lambda name: write_csv(results[name], paths[name]), paths)
    return paths


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV export, as strings unless a ``schema`` is given; empty cells become null."""
    return spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path, schema=schema)


def read_cells(spark: SparkSession, export_paths: Mapping[str, str]) -> DataFrame:
    """Read the exports in ``export_paths``, keyed by result name, and return one row per cell."""

    def read_export(name: str) -> DataFrame:
        export_df = read_csv(spark, export_paths[name])
        return export_df.select(
            F.lit(name).alias("result"),
            F.regexp_extract("_metadata.file_name", r"\d+", 0)
            .cast("bigint")
            .alias("part"),
            F.col("_metadata.file_name").alias("file_name"),
            F.monotonically_increasing_id().alias("read_order"),
            F.map_from_arrays(
                F.lit(export_df.columns), F.array(*export_df.columns)
            ).alias("cells"),
        )

    union_df = reduce(
        DataFrame.union, map_concurrently(spark, read_export, export_paths)
    )
    numbered_df = with_position(
        union_df, ["result"], ["part", "file_name", "read_order"], "row_no"
    )
    return numbered_df.select(
        "result", "row_no", F.explode("cells").alias("column_name", "cell_text")
    )
