"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import dropwhile
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schema import CHANGE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA

# Synthetic baseline order; tests override only the fields they need.
DEFAULT_ORDER = {
    "order_id": "O1",
    "date": date(2024, 1, 15),
    "customer_id": "C1",
    "customer_segment": "Retail",
    "product_id": "P1",
    "product_name": "Lamp",
    "category": "Home",
    "sub_category": "Light",
    "region": "North",
    "city": "Aston",
    "units": 1,
    "unit_price": Decimal(100),
    "discount": Decimal(0),
    "shipping_cost": Decimal(10),
    "returned": "No",
}
CSV_HEADER = ",".join(ORDER_COLUMNS)

# Force large-scale query plans on small inputs: no partition coalescing or automatic broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_order(**overrides):
    return DEFAULT_ORDER | overrides


def make_csv_line(**overrides):
    return ",".join(str(value) for value in make_order(**overrides).values())


def write_export(path, *lines, header=CSV_HEADER, line_ending="\n"):
    """Write a CSV file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in (header, *lines)).encode())
    return str(path)


def change(change_id, operation, iso_timestamp, **overrides):
    """Build a change record at an ISO timestamp; ``received_at`` defaults to the same time."""
    timestamp = datetime.fromisoformat(iso_timestamp)
    metadata = {"change_id": change_id, "change_type": operation}
    metadata |= {"changed_at": timestamp, "received_at": timestamp}
    return (
        metadata
        | ({"order_id": "O1"} if operation == "delete" else DEFAULT_ORDER)
        | overrides
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_batches(*column_strategies):
    """Return a Hypothesis strategy that batches rows, since each example costs a Spark job."""
    return st.lists(st.tuples(*column_strategies), min_size=50, max_size=100)


def make_orders_df(spark, rows):
    return make_df(spark, rows, ORDER_SCHEMA)


def make_changes_df(spark, rows):
    return make_df(spark, rows, CHANGE_SCHEMA)


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_row_strings(result):
    """Return each row as a comma-separated string, with ``NULL`` for null values."""
    return [
        ",".join("NULL" if v is None else str(v) for v in row)
        for row in collect_rows(result)
    ]


def run_duckdb_query(sql, data_dir):
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, data_dir):
    return collect_rows(run_duckdb_query(sql, data_dir))


def index_by_key(rows, key_length):
    """Map each row's first ``key_length`` columns to the rest, asserting that keys are unique."""
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match in any order, comparing floats approximately."""
    if not any(isinstance(value, float) for row in expected for value in row):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (sorted(extra, key=repr)[:3], sorted(missing, key=repr)[:3]) == ([], [])
        return

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_row = [
            pytest.approx(v, rel=1e-7, abs=1e-12) if type(v) is float else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's column names, types and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@contextmanager
def records_moved(spark):
    """Yield counts of the records ``read`` and ``shuffled`` by the block's jobs, populated on exit.

    ``most_in_a_task`` is the maximum number of shuffle records read by a single task.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    record_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = set()
    for event_log in Path(sc.getConf().get("spark.eventLog.dir")).iterdir():
        with event_log.open(encoding="utf-8", errors="replace") as lines:
            for line in dropwhile(lambda line: job_group not in line, lines):
                if (
                    line.startswith('{"Event":"SparkListenerJobStart"')
                    and job_group in line
                ):
                    stage_ids.update(json.loads(line)["Stage IDs"])
                if line.startswith('{"Event":"SparkListenerTaskEnd"') and line.endswith(
                    "\n"
                ):
                    if (task := json.loads(line))["Stage ID"] in stage_ids:
                        metrics = task["Task Metrics"]
                        record_counts["read"] += metrics["Input Metrics"][
                            "Records Read"
                        ]
                        write_metrics = metrics["Shuffle Write Metrics"]
                        record_counts["shuffled"] += write_metrics[
                            "Shuffle Records Written"
                        ]
                        fetched = metrics["Shuffle Read Metrics"]["Total Records Read"]
                        record_counts["most_in_a_task"] = max(
                            record_counts["most_in_a_task"], fetched
                        )


def get_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
