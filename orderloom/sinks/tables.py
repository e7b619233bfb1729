"""Read and write Parquet tables by path or name. Each writer returns a scan of the stored table."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import filesystem

COMPLETION_MARKER = "_SUCCESS"

# Empty marker file identifying a directory as this library's output, safe to overwrite later.
OWNERSHIP_MARKER = "_ORDERLOOM"


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed. Partial output does not count."""
    return filesystem.exists(spark, f"{path}/{COMPLETION_MARKER}")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, path):
        return read_table(spark, path, schema)
    return empty_table(spark, schema)


def _is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem.resolve(spark, path)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0


def _pending_marker_path(path: str) -> str:
    """Return the hidden sibling path that holds the marker while Spark overwrites ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}{OWNERSHIP_MARKER}"


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Check that overwriting ``path`` would delete nothing but this library's earlier output.

    Raises:
        FileExistsError: if ``path`` is a file, or a non-empty directory with no ownership marker.
    """
    marker_paths = (f"{path}/{OWNERSHIP_MARKER}", _pending_marker_path(path))
    if not _is_missing_or_empty(spark, path) and not any(
        filesystem.exists(spark, p) for p in marker_paths
    ):
        raise FileExistsError(
            f"{path} has no {OWNERSHIP_MARKER} file, and is left as it is."
        )


def check_no_path_overlap(
    spark: SparkSession, input_path: str, output_paths: Iterable[str]
) -> None:
    """Check that a job neither overwrites its input nor reads its own outputs.

    Raises:
        ValueError: if any path matching ``input_path`` is inside an output path or contains one.
    """
    sources = {
        filesystem.qualify_path(spark, input_path),
        *filesystem.glob(spark, input_path),
    }
    for output in (filesystem.qualify_path(spark, path) for path in output_paths):
        for source in sources:
            if f"{source}/".startswith(f"{output}/"):
                raise ValueError(
                    f"The input {source} lies within an output and would be lost."
                )
            if output.startswith(f"{source}/"):
                raise ValueError(
                    f"The output {output} lies within the input and would be read."
                )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[None]:
    """Guard a block that overwrites ``path``, recording ownership even if it is interrupted."""
    check_replaceable(spark, path)
    filesystem.write_text(spark, _pending_marker_path(path), "")
    yield
    filesystem.rename(spark, _pending_marker_path(path), f"{path}/{OWNERSHIP_MARKER}")


def _writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    return rows.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def replace_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the table with ``rows``, passing ``options`` to the Parquet writer."""
    with replacing(rows.sparkSession, path):
        _writer(rows, "overwrite").options(**options).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def append_to_table(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the table, creating it if it does not exist."""
    spark = rows.sparkSession
    with replacing(spark, path) if _is_missing_or_empty(spark, path) else nullcontext():
        _writer(rows, "append").parquet(path)
    return read_table(spark, path, rows.schema)


def create_table_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` only if no table exists at ``path``. An existing table is left unchanged."""
    spark = rows.sparkSession
    if filesystem.glob_exists(spark, f"{path}/[^_.]*"):
        return read_table(spark, path, rows.schema)
    return append_to_table(rows, path)


def save_orders(
    orders: DataFrame, table_name: str, replace: bool = True, path: str | None = None
) -> DataFrame:
    """Save orders as a catalog table so that other sessions can query them with SQL.

    An existing table is overwritten, including its schema, unless ``replace=False``.
    Data files are written to ``path`` if given, otherwise to the catalog's warehouse directory.
    """
    spark = orders.sparkSession
    if replace or not spark.catalog.tableExists(table_name):
        writer = orders.write.option("path", path) if path else orders.write
        with replacing(spark, path) if path else nullcontext():
            writer.saveAsTable(table_name, format="parquet", mode="overwrite")
    return spark.table(table_name)
