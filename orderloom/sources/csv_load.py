"""Overwrite the orders table with a CSV export if it meets the data quality thresholds.

Each line is parsed and cast once into a staging table partitioned by validation outcome, with
counts collected during the write. The target tables are overwritten only if those counts pass.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.csv_text import NULL_MARKERS
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import scratch_path, scratch_scope
from orderloom.sinks.tables import check_no_path_overlap, read_table, replace_table
from orderloom.sources.csv_orders import (
    BAD_VALUE,
    OrderFiles,
    read_order_files,
    with_named_extras,
)
from orderloom.sources.text_lines import steady_splits

log = logging.getLogger(__name__)

_NO_DEFECT = "none"


class CorruptExportError(ValueError):
    """Raised when an export has too many errors to replace the stored orders."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded rows, rejected files and lines, and invalid values set to null."""

    loaded_rows: int
    refused_files: int
    refused_lines: int
    bad_values: int = 0
    extra_columns: Sequence[str] = field(default=(), compare=False)

    def __str__(self) -> str:
        return (
            f"Refused {self.refused_lines} lines and {self.refused_files} files, and found "
            f"{self.bad_values} bad values in {self.loaded_rows} usable rows"
        )

    def exceeds(
        self, max_refused_lines: int | None, max_bad_values: int | None
    ) -> bool:
        """Return whether the load exceeds a limit. If only one is given, it applies to both counts.

        When any limit is set, a rejected file or an export with no usable rows also fails.
        """
        limits = [
            limit for limit in (max_refused_lines, max_bad_values) if limit is not None
        ]
        return bool(limits) and (
            self.refused_files > 0
            or self.loaded_rows == 0
            or self.refused_lines > limits[0]
            or self.bad_values > limits[-1]
        )


def _stage_export(
    spark: SparkSession, files: OrderFiles
) -> tuple[DataFrame, dict[str, int]]:
    problem = F.col("problem")
    is_header = F.col("line_no") == 1
    is_loaded = problem.isin(_NO_DEFECT, BAD_VALUE)
    outcomes_df = files.outcomes().fillna({"problem": _NO_DEFECT})
    observation = Observation()
    staging_path = scratch_path(spark, "load")
    outcomes_df.observe(
        observation,
        F.count_if(is_loaded).alias("loaded_rows"),
        F.count_if(is_header).alias("refused_files"),
        F.count_if(~is_loaded & ~is_header).alias("refused_lines"),
        F.zeroifnull(F.sum(F.array_size("bad_columns"))).alias("bad_values"),
    ).write.partitionBy("problem").parquet(staging_path)
    return read_table(spark, staging_path, outcomes_df.schema), observation.get


def load_orders(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    refused_path: str,
    null_markers: Sequence[str] = NULL_MARKERS,
    max_refused_lines: int | None = None,
    *,
    max_bad_values: int | None = None,
    lenient: bool = False,
    before_replacing: Callable[[], None] = lambda: None,
) -> LoadReport:
    """Overwrite the orders table with the CSV files at ``input_path``.

    Extra columns are stored under their original names. Rejected lines, and lines with an invalid
    value that was set to null, are written to ``refused_path``.

    Args:
        lenient: also accept spreadsheet-style formats; see :func:`read_order_files`.
        before_replacing: called once the export is accepted, before anything is overwritten.

    Raises:
        ValueError: if the input path overlaps an output path.
        CorruptExportError: if the load :meth:`~LoadReport.exceeds` the limits. Both tables are
            left unchanged, and the invalid lines are written to ``<refused_path>_rejected``.
    """
    rejected_path = f"{refused_path}_rejected"
    check_no_path_overlap(spark, input_path, [table_path, refused_path, rejected_path])
    lineage_columns = ["source_file", "line_no"]
    problem = F.col("problem")
    with scratch_scope(spark):
        with steady_splits(spark):
            files = read_order_files(spark, input_path, null_markers, lenient)
            (staged_df, counts), extra_columns = run_concurrently(
                spark, lambda: _stage_export(spark, files), files.extra_names
            )
        report = LoadReport(**counts, extra_columns=extra_columns)
        invalid_df = staged_df.filter(problem != _NO_DEFECT).select(
            *lineage_columns, problem, "line_text", "bad_columns"
        )
        if report.exceeds(max_refused_lines, max_bad_values):
            replace_table(invalid_df, rejected_path)
            raise CorruptExportError(f"{report} of {input_path}; see {rejected_path}.")

        before_replacing()
        loaded_df = staged_df.filter(problem.isin(_NO_DEFECT, BAD_VALUE))
        orders = with_named_extras(
            loaded_df.select(*lineage_columns, *ORDER_COLUMNS, "extra_columns"),
            extra_columns,
        )
        run_concurrently(
            spark,
            lambda: replace_table(orders, table_path),
            lambda: replace_table(invalid_df, refused_path),
        )
    log.info("Loaded %s. %s; see %s.", input_path, report, refused_path)
    return report
