"""Scratch tables on shared storage, which survive executor loss.

Each application creates its own directory under ``spark.checkpoint.dir``. Only that directory
and its subdirectories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.orderloom.outputDir"

_RUN_FOLDER_NAME = f"orderloom-{uuid.uuid4().hex}"
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def _run_folder(spark: SparkSession) -> str:
    run_dir = f"{shared_root(spark)}/{_RUN_FOLDER_NAME}"
    fs, hadoop_path = filesystem.resolve(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return run_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope ends."""
    return f"{_scoped_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """Return the path where a built-in query writes a table, model or report.

    If the session configures an output directory, the path is the same on every run and is never
    cleaned up. Otherwise it is a scratch path.
    """
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long job."""
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = filesystem.resolve(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Besides truncating lineage and avoiding recomputation, this makes a join safe at any size.
    Spark sees the table's actual size and broadcasts it only below the broadcast threshold. Above
    that, both sides get a fresh shuffle, which lets adaptive execution split a skewed join key.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
