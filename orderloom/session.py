"""SparkSession configuration and shuffle partition sizing for the jobs."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs share a long prefix and sort slowly, so prefer hash joins when partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above this many groups per task (default 128), sketches fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A refresh or a micro-batch generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Compressed input expands severalfold in a shuffle, so this yields partitions of about 256 MB.
INPUT_BYTES_PER_PARTITION = 64 * 1024**2
MAX_SHUFFLE_PARTITIONS = 200_000

ROWS_PER_TASK_SETTING = "spark.orderloom.rowsPerTask"
ROWS_PER_TASK = 250_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str = "orderloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session; master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS, default))


def tasks_for(*dfs: DataFrame) -> int:
    """Count the rows in ``dfs``, and return a partition count for a step that holds them in memory.

    Adaptive execution sizes tasks by compressed bytes, which for narrow rows can be a small
    fraction of their in-memory size. It does not override an explicit ``repartition`` count.
    """
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    num_partitions = ceil(sum(df.count() for df in dfs) / rows_per_task)
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        MAX_SHUFFLE_PARTITIONS,
    )


def size_shuffles(
    spark: SparkSession,
    input_path: str,
    bytes_per_partition: int = INPUT_BYTES_PER_PARTITION,
) -> None:
    """Raise the initial shuffle partition count to suit the input size, unless it is already set.

    Adaptive execution coalesces the partitions wherever a shuffle turns out to be small.
    """
    if spark.conf.get(_INITIAL_PARTITIONS, None) is not None:
        return
    num_partitions = ceil(
        filesystem.total_bytes(spark, input_path) / bytes_per_partition
    )
    if num_partitions > shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, min(num_partitions, MAX_SHUFFLE_PARTITIONS))
