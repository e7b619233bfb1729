"""Spark SQL interface: temp views of the orders, and SQL queries for the seven results."""

from collections.abc import Mapping, Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.operators.enrich import enrich
from orderloom.reports.layout import RESULT_SPECS
from orderloom.schema import ORDER_COLUMNS
from orderloom.sinks.tables import create_table_if_absent


def publish_views(orders: DataFrame, prefix: str = "") -> DataFrame:
    """Register the ``orders`` and ``orders_enriched`` temp views, and return the enriched orders.

    A ``prefix`` on both view names lets several order datasets share one session.
    """
    orders.createOrReplaceTempView(f"{prefix}orders")
    enriched = enrich(orders)
    enriched.createOrReplaceTempView(f"{prefix}orders_enriched")
    return enriched


def result_sql(name: str) -> str:
    """Load the Spark SQL for the named result; its ``:enriched`` parameter names the input view."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def run_script(
    orders: DataFrame, table_path: str, prefix: str = ""
) -> dict[str, DataFrame]:
    """Write ``orders`` unless the table exists, register the views and run all seven queries."""
    publish_views(
        create_table_if_absent(orders.select(*ORDER_COLUMNS), table_path), prefix
    )
    params = {"enriched": f"{prefix}orders_enriched"}
    return {
        name: orders.sparkSession.sql(result_sql(name), args=params)
        for name in RESULT_SPECS
    }


def revenue_by_columns(
    spark: SparkSession, view: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row count, revenue and net revenue per value of each given string column.

    ``view`` names a view of enriched orders. Null values form their own group.
    """
    params, map_entries = {"enriched": view}, []
    for index, column in enumerate(columns):
        params[f"name{index}"] = column
        map_entries.append(f":name{index}, `{column.replace('`', '``')}`")
    query = f"""
        WITH cells AS (
            SELECT revenue, net_revenue,
                explode(CAST(map({", ".join(map_entries)}) AS MAP<STRING, STRING>))
                    AS (column_name, value)
            FROM IDENTIFIER(:enriched)
        )
        SELECT column_name, value, count(*) AS n_rows,
            sum(revenue) AS revenue, sum(net_revenue) AS net_revenue
        FROM cells
        GROUP BY column_name, value"""
    return spark.sql(query, args=params)


def stack_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union results into long format, one row per metric value, including nulls."""

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        null_key = F.lit(None).cast("string")
        key_1, key_2, *_ = [*map(F.col, RESULT_SPECS[name].keys), null_key, null_key]
        metrics = list(RESULT_SPECS[name].figures)
        values = F.array(*[F.col(metric).cast(TOTAL_AMOUNT_TYPE) for metric in metrics])
        return df.select(
            F.lit(name).alias("result"),
            key_1.alias("key_1"),
            key_2.alias("key_2"),
            F.explode(F.map_from_arrays(F.lit(metrics), values)).alias(
                "measure", "value"
            ),
        )

    return reduce(DataFrame.union, [unpivot(name, df) for name, df in results.items()])
