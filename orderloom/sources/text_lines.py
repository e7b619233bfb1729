"""Read text files as rows of ``source_file``, ``line_no`` and ``line_text``.

A large file is read by many tasks, one split each. The first scan aggregates one row of statistics
per split. The second numbers each line by adding its position in the split to the line counts of
the file's preceding splits. The text is never copied, and no task holds or sorts a whole file.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.operators.joins import fits_broadcast
from orderloom.scratch import materialize

# A quoted field left open for more lines than this is treated as malformed.
MAX_RECORD_LINES = 100_000

_SPLIT = ["source_file", "split_start", "split_length", "task"]
_PARALLELISM = "spark.sql.files.minPartitionNum"


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans in the block, even if the executor count changes."""
    if spark.conf.get(_PARALLELISM, None) is not None:
        yield
        return
    spark.conf.set(_PARALLELISM, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_PARALLELISM)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read unnumbered lines with split metadata from a file, or recursively from a directory."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").alias("line_text"),
    )


def _strip_trailing_cr(text: Column) -> Column:
    all_but_last_byte = text.cast("binary").substr(F.lit(1), F.octet_length(text) - 1)
    return F.when(text.endswith("\r"), all_but_last_byte.cast("string")).otherwise(text)


def _toggles_quoting() -> Column:
    """Return whether a line has an odd number of quotes, and so opens or closes a quoted field."""
    unquoted = F.replace("line_text", F.lit('"'))
    return (F.octet_length("line_text") - F.octet_length(unquoted)) % 2 == 1


def _merge_lines_across_partitions(
    lines: DataFrame, start_line_no: Column
) -> DataFrame:
    """Merge lines from any partition into records, grouped by each record's ``start_line_no``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return (
        lines.withColumn("first_no", start_line_no)
        .groupBy("source_file", "first_no")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumn("line_text", _strip_trailing_cr(F.col("line_text")))
        .withColumnRenamed("first_no", "line_no")
    )


def _merge_adjacent_lines(lines: DataFrame, toggles_quoting: Column) -> DataFrame:
    """Merge lines into records without a shuffle. Lines must be ordered, with balanced quotes."""
    max_lines = MAX_RECORD_LINES

    def build_records(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        texts = batch["line_text"]
        record_lines = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts)
        record_keys = batch.select(["source_file", "line_no"]).take(offsets[:-1])
        record_texts = pc.binary_join(record_lines, pa.scalar(b"\n", texts.type))
        return record_keys.append_column("line_text", record_texts)

    def merge_partition_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer each batch's last record, since it may continue in the next batch.
        buffered = []
        open_quote_line = np.empty(0, np.int64)
        for batch in batches:
            line_nos = batch["line_no"].to_numpy()
            toggles = batch["toggles"].to_numpy(zero_copy_only=False)
            toggle_lines = np.append(open_quote_line, line_nos[toggles])
            prior_toggles = len(open_quote_line) + np.cumsum(toggles) - toggles
            is_continuation = (prior_toggles % 2 == 1) & (
                line_nos - np.append(0, toggle_lines)[prior_toggles] < max_lines
            )
            open_quote_line = toggle_lines[len(toggle_lines) // 2 * 2 :]

            (pending,) = (
                pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()
            )
            record_starts = np.union1d(
                [0], np.flatnonzero(~is_continuation) + len(pending) - len(batch)
            )
            if len(record_starts) > 1:
                yield build_records(pending, record_starts)
            buffered = [pending.slice(record_starts[-1])]
        for remainder in buffered:
            yield build_records(remainder, np.array([0, len(remainder)]))

    # Pass the text as binary because a file may not be valid UTF-8.
    text = F.col("line_text")
    return (
        lines.withColumn("toggles", toggles_quoting)
        .select("source_file", "line_no", "toggles", text.cast("binary"))
        .mapInArrow(
            merge_partition_lines, "source_file string, line_no long, line_text binary"
        )
        .withColumn("line_text", _strip_trailing_cr(text.cast("string")))
    )


class TextFiles:
    """The output of :func:`scan_lines` with per-split statistics. Lines end with LF or CRLF.

    Args:
        parse_header: derives metadata columns from a file's first line, added to all its lines.
    """

    def __init__(
        self,
        raw_lines: DataFrame,
        parse_header: Callable[[Column], dict[str, Column]] = lambda _: {},
    ):
        self._scanned = raw_lines.withColumns(
            {
                "task": F.spark_partition_id(),
                "read_order": F.monotonically_increasing_id(),
            }
        )
        toggle_position = F.when(_toggles_quoting(), F.col("read_order"))
        file_window = Window.partitionBy("source_file").orderBy("split_start")
        preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
        metadata_columns = parse_header(F.col("first_line"))
        self._described = list(metadata_columns)
        self._splits = materialize(
            self._scanned.groupBy(*_SPLIT)
            .agg(
                F.count("*").alias("lines"),
                F.min("read_order").alias("first_read"),
                F.min_by("line_text", "read_order").alias("first_line"),
                F.count(toggle_position).alias("toggles"),
                F.min(toggle_position).alias("first_toggle"),
                F.max(toggle_position).alias("last_toggle"),
            )
            .withColumns(
                {
                    "offset": F.zeroifnull(F.sum("lines").over(preceding_splits))
                    + 1
                    - F.col("first_read"),
                    "first_line": F.first(_strip_trailing_cr(F.col("first_line"))).over(
                        file_window
                    ),
                    "begins_quoted": F.zeroifnull(
                        F.sum("toggles").over(preceding_splits)
                    )
                    % 2
                    == 1,
                    "ends_quoted": F.sum("toggles").over(file_window) % 2 == 1,
                }
            )
            .withColumn("first_toggle", F.col("first_toggle") + F.col("offset"))
            .withColumn("last_toggle", F.col("last_toggle") + F.col("offset"))
            .withColumn("earlier_toggle", F.max("last_toggle").over(preceding_splits))
            .withColumn(
                "first_line_goes_on",
                F.min("first_toggle").over(file_window).eqNullSafe(1),
            )
            .withColumns(metadata_columns)
            .drop("lines", "first_read", "first_line", "toggles")
        )

    def descriptions(self) -> DataFrame:
        """Return one row per file, with the metadata columns from ``parse_header``."""
        return self._splits.filter(F.col("split_start") == 0).select(
            "source_file", *self._described
        )

    def _numbered(self, splits: DataFrame) -> DataFrame:
        split_mismatch_error = F.raise_error(
            F.lit("The files were split differently in a second scan.")
        )
        line_no = F.col("read_order") + F.coalesce("offset", split_mismatch_error)
        return self._scanned.join(splits, _SPLIT, "left").withColumn("line_no", line_no)

    def _numbered_in_order(self) -> DataFrame:
        """Return each split's lines in order. Shuffle only if split stats cannot be broadcast."""
        if fits_broadcast(self._splits):
            return self._numbered(self._splits.hint("broadcast"))
        repartitioned_df = self._numbered(self._splits).repartition(*_SPLIT)
        return repartitioned_df.sortWithinPartitions(*_SPLIT, "line_no")

    def lines(self) -> DataFrame:
        """Return the lines, numbered from 1 within each file."""
        text = _strip_trailing_cr(F.col("line_text")).alias("line_text")
        return self._numbered(self._splits).select(
            "source_file", "line_no", text, *self._described
        )

    def records(self) -> DataFrame:
        """Like :meth:`lines`, but a line break inside double quotes does not end a record.

        Each record has the number of its first line and no metadata columns. Records are assembled
        by the task that reads them; only those crossing a split boundary require a shuffle.
        """
        line_no = F.col("line_no")
        last_toggle = F.col("last_toggle")
        in_leading_fragment = F.col("begins_quoted") & (
            line_no <= F.coalesce("first_toggle", line_no)
        )
        in_trailing_fragment = F.col("ends_quoted") & (line_no >= last_toggle)
        start_line_no = F.when(in_leading_fragment, F.col("earlier_toggle")).when(
            in_trailing_fragment, last_toggle
        )
        spans_splits = (line_no - start_line_no < MAX_RECORD_LINES).eqNullSafe(True)
        lines = self._numbered_in_order()
        local_records = _merge_adjacent_lines(
            lines.filter(~spans_splits), start_line_no.isNull() & _toggles_quoting()
        )
        return local_records.unionByName(
            _merge_lines_across_partitions(lines.filter(spans_splits), start_line_no)
        )

    def first_records(self) -> DataFrame:
        """Return each file's first row of :meth:`records` without assembling the others."""
        max_line_no = F.when(F.col("first_line_goes_on"), MAX_RECORD_LINES).otherwise(1)
        preceding_lines = Window.partitionBy("source_file").orderBy("line_no")
        preceding_lines = preceding_lines.rowsBetween(Window.unboundedPreceding, -1)
        lines = (
            self._numbered(self._splits)
            .filter(F.col("line_no") <= max_line_no)
            .withColumn("toggles", F.count_if(_toggles_quoting()).over(preceding_lines))
        )
        return _merge_lines_across_partitions(
            lines.filter(F.col("toggles") < 2), F.lit(1).cast("long")
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, or recursively from a directory."""
    return TextFiles(scan_lines(spark.read, path)).lines()
