"""Command-line interface to refresh reports, run queries or SQL, and merge or stream changes."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom import directory, filesystem
from orderloom.changes.merge import merge_changes
from orderloom.functions.csv_text import NULL_MARKERS
from orderloom.plans.refresh import Refresh
from orderloom.reports.views import publish_views
from orderloom.schema import CHANGE_SCHEMA, ORDER_SCHEMA, RETURNS_LOG_SCHEMA
from orderloom.scratch import OUTPUT_SETTING
from orderloom.session import build_session, size_shuffles
from orderloom.sinks.month_store import MonthStore
from orderloom.sinks.tables import empty_table, read_table
from orderloom.sources.conform import conform_orders
from orderloom.sources.csv_load import CorruptExportError
from orderloom.streaming.export_ingest import ExportIngest, watch_exports
from orderloom.streaming.feeds import read_feed
from orderloom.streaming.figures import LiveKpis, LiveReturnBands
from orderloom.streaming.job import StreamJob
from orderloom.streaming.orders import CurrentOrders, EnrichedOrders
from orderloom.streaming.return_matches import ReturnMatches
from orderloom.streaming.sales import DailyTopProducts, HourlyRevenue
from orderloom.streaming.sessions import OrderSessions

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "export-ingest": ExportIngest,
    "enriched-orders": EnrichedOrders,
    "current-orders": CurrentOrders,
    "kpis": LiveKpis,
    "return-bands": LiveReturnBands,
    "hourly-revenue": HourlyRevenue,
    "daily-top-products": DailyTopProducts,
    "order-sessions": OrderSessions,
    "return-matches": ReturnMatches,
}


def _refresh(args: argparse.Namespace) -> None:
    """Load a CSV export and refresh the results, chart data and report."""
    spark = build_session()
    size_shuffles(spark, args.input)
    job = Refresh(
        spark,
        args.input,
        args.output,
        charts=not args.no_charts,
        null_markers=sorted({"", *args.null_markers}),
        max_refused_lines=args.max_refused_lines,
        max_bad_values=args.max_bad_values,
        lenient=args.lenient,
        table_name=args.table,
    )
    try:
        load_summary = job.run().load
    except (CorruptExportError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
    print(f"Loaded {load_summary.loaded_rows} rows into {args.output}. {load_summary}.")


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for package in directory.PACKAGES:
        print(f"{package}:")
        for name, query in directory.get_package_queries(package).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of shop tables."""
    spark = build_session()
    size_shuffles(spark, args.data)
    if args.keep:
        spark.conf.set(OUTPUT_SETTING, args.keep)
    _write_or_show(directory.get_all_queries()[args.name](spark, args.data), args)


def _run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL against the orders and orders_enriched views."""
    spark = build_session()
    size_shuffles(spark, args.orders)
    publish_views(conform_orders(spark.read.parquet(args.orders)))
    _write_or_show(spark.sql(args.text), args)


def _run_merge(args: argparse.Namespace) -> None:
    """Merge changes into month-partitioned orders, rewriting only the affected partitions."""
    spark = build_session()
    store = MonthStore(spark, args.store)
    if args.orders and not filesystem.exists(spark, args.store):
        size_shuffles(spark, args.orders)
        store.replace_all(conform_orders(spark.read.parquet(args.orders)))
    size_shuffles(spark, args.store)
    merge_changes(store, read_table(spark, args.changes, CHANGE_SCHEMA), args.id)
    print(f"{args.store} now holds {store.read().count()} rows.")


def _create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if STREAM_JOBS[args.job] is not LiveKpis:
        return STREAM_JOBS[args.job](spark, args.folder)
    if args.orders:
        return LiveKpis(
            spark, args.folder, read_table(spark, args.orders, ORDER_SCHEMA)
        )
    return LiveKpis(spark, args.folder, empty_table(spark, ORDER_SCHEMA))


def _read_input_streams(job: StreamJob, args: argparse.Namespace) -> list[DataFrame]:
    if isinstance(job, ExportIngest):
        return [watch_exports(job.spark, args.inbox)]
    changes = read_feed(job.spark, args.inbox, CHANGE_SCHEMA)
    if not isinstance(job, ReturnMatches):
        return [changes]
    if not args.returns_inbox:
        raise SystemExit("return-matches needs --returns-inbox")
    return [changes, read_feed(job.spark, args.returns_inbox, RETURNS_LOG_SCHEMA)]


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a stream; without --every, process the backlog, show the result and stop."""
    job = _create_stream_job(build_session(), args)
    job.state_partitions = args.state_partitions
    if args.every:
        job.follow(*_read_input_streams(job, args), every=args.every)
    else:
        job.catch_up(*_read_input_streams(job, args))
    _write_or_show(job.read(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--input", required=True, help="a CSV file, or a folder of them"
    )
    refresh.add_argument(
        "--output", required=True, help="the folder whose outputs are renewed"
    )
    refresh.add_argument(
        "--no-charts", action="store_true", help="leave out the chart data"
    )
    refresh.add_argument(
        "--max-refused-lines", type=int, help="with more, keep the earlier outputs"
    )
    refresh.add_argument(
        "--max-bad-values", type=int, help="the same for values that become null"
    )
    refresh.add_argument(
        "--lenient", action="store_true", help="take what spreadsheets write"
    )
    refresh.add_argument(
        "--table", help="also store the orders as this table of the catalog"
    )
    refresh.add_argument(
        "--null-markers",
        nargs="*",
        default=NULL_MARKERS,
        help="texts, besides none, for no value",
    )

    add_command("list", _list_queries)

    query = add_command("query", _run_query, output_parser)
    query.add_argument(
        "name", choices=list(directory.get_all_queries()), metavar="NAME"
    )
    query.add_argument(
        "--data", required=True, help="the folder with the shop's Parquet tables"
    )
    query.add_argument(
        "--keep", help="a folder for the tables and models that the query writes"
    )

    sql = add_command("sql", _run_sql, output_parser)
    sql.add_argument("text", help="the statement")
    sql.add_argument("--orders", required=True, help="a Parquet table of orders")

    merge = add_command("merge", _run_merge)
    merge.add_argument(
        "--store", required=True, help="the folder of the orders by month"
    )
    merge.add_argument("--changes", required=True, help="a Parquet table of changes")
    merge.add_argument(
        "--id", required=True, type=int, help="greater for each new set of changes"
    )
    merge.add_argument(
        "--orders", help="the Parquet table to start from if there is no store yet"
    )

    stream = add_command("stream", _run_stream, output_parser)
    stream.add_argument("job", choices=list(STREAM_JOBS))
    stream.add_argument(
        "--inbox", required=True, help="where change or export files arrive"
    )
    stream.add_argument(
        "--folder", required=True, help="where tables and checkpoints are kept"
    )
    stream.add_argument(
        "--every", help='keep running, a batch per interval like "1 minute"'
    )
    stream.add_argument(
        "--state-partitions", type=int, help="tasks for the state; fixed at start"
    )
    stream.add_argument(
        "--orders", help="kpis: the Parquet table of orders before any change"
    )
    stream.add_argument(
        "--returns-inbox", help="return-matches: where return entries arrive"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)
