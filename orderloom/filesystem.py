"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can read."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, without a trailing slash."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(hadoop_path, resolve(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern; fast even with many matches."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total recursive size in bytes of everything matching a path or glob pattern."""
    matches = [resolve(spark, path) for path in glob(spark, pattern)]
    return sum(
        fs.getContentSummary(hadoop_path).getLength() for fs, hadoop_path in matches
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
