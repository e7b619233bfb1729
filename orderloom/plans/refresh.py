"""Refresh pipeline that builds the orders table, results, charts and report from a CSV export.

Output directory layout::

    orders/          the typed orders (Parquet)
    refused/         lines that were rejected or had a value set to null, with reasons (Parquet)
    table/           data files of the named table, if requested (Parquet)
    totals/          per-product and per-market aggregates shared by the results (Parquet)
    results/<name>/  the seven results with all their columns (Parquet)
    data/<name>/     the seven results in the compact layout (CSV)
    charts/<name>/   data for the five charts (CSV)
    report/          the stakeholder report (Markdown)
    progress.json    checkpoint of the completed steps

Every step fully overwrites its own output, so an interrupted refresh can safely be rerun. The
rerun skips completed steps unless the input has changed.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.concurrency import map_concurrently
from orderloom.functions.csv_text import NULL_MARKERS
from orderloom.operators.enrich import enrich
from orderloom.plans.progress import RefreshProgress, fingerprint
from orderloom.reports import markdown, results
from orderloom.reports.charts import CHARTS
from orderloom.reports.layout import RESULT_SPECS
from orderloom.reports.views import publish_views
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sinks.csv_files import write_csv
from orderloom.sinks.tables import (
    check_no_path_overlap,
    check_replaceable,
    read_table,
    replace_table,
    save_orders,
)
from orderloom.sources.csv_load import LoadReport, load_orders
from orderloom.sources.csv_orders import extra_value

log = logging.getLogger(__name__)

Steps = dict[str, Callable[[], LoadReport | None]]

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class Refresh:
    """A job that refreshes ``output_dir`` from the CSV file or directory at ``input_path``.

    Attributes:
        charts: whether to write the chart data.
        null_markers: strings to parse as null.
        max_refused_lines: maximum number of rejected lines. If set, exceeding it, a rejected file
            or an empty input fails the refresh and preserves the previous outputs.
        view_prefix: prefix for the view names ``orders`` and ``orders_enriched``.
        max_bad_values: the equivalent limit for invalid values that are set to null. If only one
            of the two limits is given, it applies to both.
        lenient: also accept units such as ``2.0``, dates with times, and quoted line breaks.
        table_name: also save the orders, including extra columns, as this catalog table.
    """

    spark: SparkSession
    input_path: str
    output_dir: str
    charts: bool = True
    null_markers: Sequence[str] = NULL_MARKERS
    max_refused_lines: int | None = None
    view_prefix: str = ""
    max_bad_values: int | None = None
    lenient: bool = False
    table_name: str | None = None

    def __post_init__(self) -> None:
        check_no_path_overlap(
            self.spark,
            self.input_path,
            map(self.path, [*self._folders(), _PROGRESS_FILE]),
        )

    def _folders(self) -> list[str]:
        """List every directory that this refresh may overwrite."""
        step_names = [name for stage in self._stages(None) for name in stage]
        return [
            *step_names,
            "refused",
            "refused_rejected",
            *[f"results/{name}" for name in RESULT_SPECS],
        ]

    def path(self, output: str) -> str:
        """Where an output such as ``orders`` or ``data/monthly`` lies."""
        return f"{self.output_dir}/{output}"

    def run(self, until: str | None = None) -> RefreshProgress:
        """Run the pending steps and publish the views over the new orders.

        If ``until`` names an output such as ``orders`` or ``data/kpis``, stop once it is written.
        A later run resumes from there, for example after the rejected lines have been reviewed.
        """
        load_options = [sorted(self.null_markers), self.lenient, self.table_name]
        input_id = f"{fingerprint(self.spark, self.input_path)} {load_options}"
        progress = RefreshProgress(self.spark, self.path(_PROGRESS_FILE), input_id)
        stages = self._stages(progress)
        steps = {name: step for stage in stages for name, step in stage.items()}
        step_names = list(steps)
        if until and until not in step_names:
            raise ValueError(
                f"Unknown output {until!r}; choose from {', '.join(step_names)}."
            )
        requested = step_names[: step_names.index(until) + 1] if until else step_names
        pending = [name for name in requested if name not in progress.finished]

        def run_step(name: str) -> None:
            progress.finish_step(name, load=steps[name]())
            log.info("Wrote %s", self.path(name))

        for stage in stages:
            map_concurrently(
                self.spark, run_step, [name for name in pending if name in stage]
            )
        if requested == step_names:
            publish_views(self._published_orders(), self.view_prefix)
            progress.finish()
        return progress

    def _stages(self, progress: RefreshProgress | None) -> list[Steps]:
        """Return the steps, keyed by output, in stages that depend only on earlier stages."""
        charts = CHARTS if self.charts else {}
        table_step = (
            {"table": partial(self._write_table, progress)} if self.table_name else {}
        )
        return [
            {"orders": partial(self._load, progress)},
            {"totals": self._write_totals, **table_step},
            {
                f"data/{name}": partial(self._write_result, name)
                for name in RESULT_SPECS
            },
            {
                "report": self._write_report,
                **{
                    f"charts/{name}": partial(self._write_chart, name)
                    for name in charts
                },
            },
        ]

    def _load(self, progress: RefreshProgress) -> LoadReport:
        def prepare_overwrite() -> None:
            for folder in self._folders():
                check_replaceable(self.spark, self.path(folder))
            progress.begin()

        return load_orders(
            self.spark,
            self.input_path,
            self.path("orders"),
            self.path("refused"),
            self.null_markers,
            self.max_refused_lines,
            max_bad_values=self.max_bad_values,
            lenient=self.lenient,
            before_replacing=prepare_overwrite,
        )

    def _write_table(self, progress: RefreshProgress) -> None:
        extra_columns = map(extra_value, progress.load.extra_columns)
        orders = self.spark.read.parquet(self.path("orders")).select(
            *ORDER_COLUMNS, *extra_columns
        )
        location = filesystem.qualify_path(self.spark, self.path("table"))
        save_orders(orders, self.table_name, path=location)

    def _published_orders(self) -> DataFrame:
        if self.table_name:
            return self.spark.table(self.table_name)
        return self.spark.read.parquet(self.path("orders"))

    def _enriched(self) -> DataFrame:
        return enrich(read_table(self.spark, self.path("orders"), ORDER_SCHEMA))

    def _write_totals(self) -> None:
        replace_table(
            results.compute_shared_totals(self._enriched()), self.path("totals")
        )

    def _write_result(self, name: str) -> None:
        spec = RESULT_SPECS[name]
        shared_totals = self.spark.read.parquet(self.path("totals"))
        result = results.from_shared_totals(name, self._enriched(), shared_totals)
        saved_result = replace_table(result, self.path(f"results/{name}"))
        write_csv(
            spec.in_layout(spec.in_order(saved_result), "compact"),
            self.path(f"data/{name}"),
        )

    def _read_result(self, name: str) -> DataFrame:
        return read_table(
            self.spark, self.path(f"results/{name}"), RESULT_SPECS[name].schema
        )

    def _write_chart(self, name: str) -> None:
        result_name, build_chart_data = CHARTS[name]
        write_csv(
            build_chart_data(self._read_result(result_name)),
            self.path(f"charts/{name}"),
        )

    def _write_report(self) -> None:
        report_inputs = {
            name: self._read_result(name) for name in markdown.REPORTED_RESULTS
        }
        markdown.write_report(
            markdown.build_report_lines(report_inputs), self.path("report")
        )


def refresh(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    charts: bool = True,
    **options,
) -> LoadReport:
    """Run or resume a full refresh and return the loaded and rejected row counts.

    ``options`` are the other attributes of :class:`Refresh`.
    """
    return Refresh(spark, input_path, output_dir, charts, **options).run().load
