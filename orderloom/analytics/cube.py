"""Headline KPIs for every combination of report filters."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators import totals
from orderloom.operators.distinct import partial_distinct_counts

DIMENSIONS = ("month", "region", "category", "customer_segment")

_DISTINCT_COUNTS = {"total_orders": "order_id", "unique_customers": "customer_id"}


def kpi_cube(enriched: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Compute exact KPIs for each grouping set of ``dimensions``, identified by ``level``.

    A cube replicates its input once per grouping set, so the input is first pre-aggregated to the
    finest grain.
    """
    grouping_sets = {
        ",".join(subset) or "all": subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    }
    grouped_dims = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    level = F.when(grouped_dims == "", "all").otherwise(grouped_dims).alias("level")

    partial_aggs = (
        totals.aggregate_by(enriched, dimensions)
        .cube(*dimensions)
        .agg(level, *totals.rollup_aggregates())
    )
    for name, column in _DISTINCT_COUNTS.items():
        counts = partial_distinct_counts(enriched, column, grouping_sets, name)
        partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
    distinct_counts = [
        F.zeroifnull(F.sum(name)).alias(name) for name in _DISTINCT_COUNTS
    ]
    return (
        partial_aggs.groupBy("level", *dimensions)
        .agg(*distinct_counts, *totals.rollup_aggregates())
        .select("level", *dimensions, *_DISTINCT_COUNTS, *totals.kpi_columns())
    )
