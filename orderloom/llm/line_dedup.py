"""Line-level deduplication of boilerplate across documents, such as menus, footers and licences.

Lines are shuffled as 128-bit hashes. They are range-partitioned by hash and document to avoid skew:
a line found in a third of the corpus is spread over many partitions. Each partition is sorted by
hash, document and position, so one pass finds the first occurrence of every hash. Only a
partition's two boundary hashes can span partitions, and these are reconciled afterwards.

The result is a run-length-encoded keep bitmap for each document with lines to drop. The text is not
read again until the bitmaps are applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import WHITESPACE, ascii_lower, let, text_or_empty
from orderloom.llm.frames import (
    join_as_struct,
    document_key,
    alias_columns,
    materialize_and_cleanup,
    unique_column_name,
)
from orderloom.scratch import materialize
from orderloom.session import shuffle_partitions

_HASH_COLUMNS = ["hash", "second_hash"]


def _extract_line_occurrences(
    docs: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the hash, document key and position of each line that meets ``min_length``."""
    lines = docs.select(
        F.struct(*alias_columns(document_key(id_col, text_col))).alias("document"),
        F.split(text_or_empty(text_col), "\n").alias("lines"),
    ).select("document", F.posexplode("lines").alias("position", "line"))
    return (
        lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            F.xxhash64("line").alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("second_hash"),
            "document",
            "position",
        )
    )


def _find_candidate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return candidate duplicate occurrences, with per-partition statistics for their hash."""
    num_partitions = shuffle_partitions(occurrences.sparkSession)
    partition_window = Window.partitionBy("slice")
    document_window = Window.partitionBy("slice", *_HASH_COLUMNS).orderBy(
        F.desc("document")
    )
    position_window = document_window.orderBy(F.desc("document"), "position")
    unbounded_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The only way to confine a window to a range partition is to use the partition id as its key.
    return (
        occurrences.repartitionByRange(
            num_partitions, *_HASH_COLUMNS, F.desc("document")
        )
        .withColumn("slice", F.spark_partition_id())
        .repartitionById(num_partitions, "slice")
        .withColumns(
            {
                "first": F.first(F.struct("document", "position")).over(
                    position_window
                ),
                "nth_document": F.dense_rank().over(document_window),
            }
        )
        .withColumn("documents", F.max("nth_document").over(unbounded_window))
        .withColumns(
            {
                "least": F.min("hash").over(partition_window),
                "last": F.max("hash").over(partition_window),
            }
        )
        .withColumn(
            "at_end",
            (F.col("hash") == F.col("least")) | (F.col("hash") == F.col("last")),
        )
        .filter(F.col("at_end") | (F.col("documents") >= min_documents))
        .drop("nth_document", "least", "last")
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_own_repeats: bool
) -> DataFrame:
    """Return the document key and position of each line to drop."""
    # Each partition has two boundary hashes, so the partition count bounds the broadcast size.
    boundary_stats = (
        candidates.filter("at_end")
        .select("slice", *_HASH_COLUMNS, "first", "documents")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("first").alias("very_first"),
            F.sum("documents").alias("all_documents"),
        )
    )
    first_occurrence = F.coalesce("very_first", "first")
    should_keep = F.col("document") == first_occurrence["document"]
    if not keep_own_repeats:
        should_keep &= F.col("position") == first_occurrence["position"]
    return (
        candidates.join(F.broadcast(boundary_stats), _HASH_COLUMNS, "left")
        .filter(
            (F.coalesce("all_documents", "documents") >= min_documents) & ~should_keep
        )
        .select("document.*", "position")
    )


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    keep_own_repeats: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id``, ``text_key`` and the bitmap ``flips`` for each document with lines to drop.

    A bitmap starts in the "keep" state, and ``flips`` lists the zero-based line numbers at which it
    toggles. For example, ``[2, 5]`` drops lines 2 to 4.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing ASCII letters.
    A line of at least ``min_length`` code points found in at least ``min_documents`` documents is
    kept only in the document with the largest id. That document keeps every occurrence if
    ``keep_own_repeats`` is set, and only the first otherwise.

    Null or empty text counts as one empty line, and text is never truncated. Null ids sort lowest.
    Rows with the same id and text count as one document; rows that share only an id are separate
    documents, ordered by text hash. Empty input produces no bitmaps.
    """

    def compute() -> DataFrame:
        occurrences = materialize(
            _extract_line_occurrences(docs, min_length, id_col, text_col)
        )
        candidates = materialize(
            _find_candidate_occurrences(occurrences, min_documents)
        )
        dropped_positions = F.col("gone")
        next_positions = F.transform(dropped_positions, lambda position: position + 1)
        flips = F.sort_array(
            F.concat(
                F.array_except(dropped_positions, next_positions),
                F.array_except(next_positions, dropped_positions),
            )
        )
        return (
            _find_lines_to_drop(candidates, min_documents, keep_own_repeats)
            .groupBy("id", "text_key")
            .agg(F.collect_set("position").alias("gone"))
            .select("id", "text_key", flips.alias("flips"))
        )

    return materialize_and_cleanup(docs.sparkSession, compute)


def _filter_lines(lines: Column, flips: Column) -> Column:
    """Return a struct of the kept lines joined as ``text``, plus ``n_lines`` and ``n_dropped``."""

    def slice_kept_run(run_index: Column) -> Column:
        start = F.zeroifnull(F.get(flips, 2 * run_index - 1))
        return F.slice(
            lines,
            start + 1,
            F.coalesce(F.get(flips, 2 * run_index), F.size(lines)) - start,
        )

    run_indices = F.sequence(
        F.lit(0), F.shiftright(F.zeroifnull(F.array_size(flips)), 1)
    )
    return let(
        F.flatten(F.transform(run_indices, slice_kept_run)),
        lambda kept_lines: F.struct(
            F.concat_ws("\n", kept_lines).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_dropped"),
        ),
    )


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    *,
    drop_emptied: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter each document's lines by its keep bitmap and add ``n_lines`` and ``n_dropped``.

    Documents that become blank are retained unless ``drop_emptied`` is set. Null text stays null.
    """
    joined, bitmap_col = join_as_struct(docs, bitmaps, document_key(id_col, text_col))
    filtered_col = unique_column_name(joined, "cut")
    filtered = let(
        F.split(text_or_empty(text_col), "\n"),
        lambda lines: _filter_lines(lines, F.col(bitmap_col)["flips"]),
    )
    output_columns = {
        text_col: F.when(F.col(text_col).isNotNull(), F.col(filtered_col)["text"]),
        "n_lines": F.col(filtered_col)["n_lines"],
        "n_dropped": F.col(filtered_col)["n_dropped"],
    }
    if drop_emptied:
        # A plain filter would duplicate the line-filtering expression in its predicate.
        filtered = F.explode(
            F.filter(
                F.array(filtered),
                lambda result: (result["n_dropped"] == 0) | result["text"].rlike(r"\S"),
            )
        )
    return (
        joined.withColumn(filtered_col, filtered)
        .withColumns(output_columns)
        .drop(bitmap_col, filtered_col)
    )
