"""Load a series of exports, each overwriting the previous one, and keep a history of their KPIs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.reports.layout import RESULT_SPECS
from orderloom.reports.results import kpis
from orderloom.reports.views import publish_views
from orderloom.sinks.batches import BatchLog
from orderloom.sources.csv_load import load_orders

HISTORY_SCHEMA = f"export_date date, loaded_rows bigint, {RESULT_SPECS['kpis'].schema}"


def reload_exports(
    spark: SparkSession,
    exports: Mapping[date, str],
    output_dir: str,
    view_prefix: str = "",
) -> DataFrame:
    """Load the exports, given as paths keyed by date, into ``<output_dir>/orders`` in date order.

    Returns the history stored in ``<output_dir>/history``: the table's row count and KPIs after
    each load. Exports dated on or before the latest history entry are skipped.
    """
    orders_path = f"{output_dir}/orders"
    history = BatchLog(spark, f"{output_dir}/history", HISTORY_SCHEMA)
    last_batch_id = max(history.batch_ids(), default=0)
    for export_date, path in sorted(exports.items()):
        if export_date.toordinal() <= last_batch_id:
            continue
        report = load_orders(spark, path, orders_path, f"{output_dir}/refused")
        metrics = kpis(
            publish_views(spark.read.parquet(orders_path), view_prefix)
        ).withColumns(
            {
                "export_date": F.lit(export_date),
                "loaded_rows": F.lit(report.loaded_rows),
            }
        )
        history.append(export_date.toordinal(), metrics)
    return history.read()
