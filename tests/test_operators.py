"""Tests that skew-aware operators match the equivalent standard window or aggregation."""

import random
import re
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import ordering
from orderloom.operators.joins import join_lookup, filter_by_keys
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    records_moved,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def records():
    """Return skewed rows: half share a hot key, a quarter have a null key, and many values tie."""
    rng = random.Random(4)
    groups = [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(300)}"]) for _ in range(4000)
    ]
    return [
        (group, n, rng.choice([None, 0, rng.randrange(99)]))
        for n, group in enumerate(groups)
    ]


@pytest.fixture
def rows(spark, records):
    return make_df(spark, records, "g string, n long, value long")


@pytest.mark.parametrize("group_by", [["g"], []])
def test_sliced_window(rows, group_by):
    order_col = F.col("n")
    amount = F.zeroifnull("value")
    window = Window.partitionBy(*group_by)
    expected_sums = [
        F.sum(amount).over(window.orderBy(order_col)),
        F.sum(amount).over(window),
    ]
    sliced_df = ordering.sliced_window(
        rows,
        group_by,
        [order_col],
        running={"a": amount},
        overall={"b": amount},
        upcoming={"c": order_col},
    )
    assert_same_rows(
        collect_rows(sliced_df.select(order_col, "a", "b", "c")),
        collect_rows(
            rows.select(
                order_col,
                *expected_sums,
                F.lead(order_col).over(window.orderBy(order_col)),
            )
        ),
    )


def test_row_numbering_splits_hot_key_across_partitions(rows):
    numbered_df = ordering.with_position(rows, ["g"], ["n"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for group, *_, partition_id in collect_rows(numbered_df)
                if group == "hot"
            }
        )
        > 1
    )


def test_rank_is_equal_for_ties_and_skips_nulls(rows):
    rank = F.rank().over(Window.partitionBy("g").orderBy(F.desc("value")))
    expected_df = rows.withColumn("rank", F.when(F.col("value").isNotNull(), rank))
    assert_same_rows(
        collect_rows(ordering.with_rank(rows, ["g"], "value", "rank")),
        collect_rows(expected_df),
    )


def test_lower_quantiles(rows, records):
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    values_by_group = {}
    for group, _, value in records:
        if value is not None:
            values_by_group.setdefault(group, []).append(value)
    expected = [
        (
            group,
            *[sorted(values)[ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
        for group, values in values_by_group.items()
    ]
    assert_same_rows(
        collect_rows(ordering.lower_quantiles(rows, ["g"], "value", quantiles)),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_threshold(
    spark, rows, records, limit, join
):
    keys_df = make_df(spark, [("hot",), ("g7",), (None,)], "g string")
    filtered_df = filter_by_keys(rows, keys_df, max_broadcast_bytes=limit)
    assert join in executed_plan(filtered_df)
    assert_same_rows(
        collect_rows(filtered_df),
        [row for row in records if row[0] in ("hot", "g7", None)],
    )


@pytest.mark.parametrize("busy_key", [8, -5, None], ids=["known", "unknown", "null"])
def test_large_lookup_join_avoids_skew_on_hot_key(spark, configure, busy_key):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.orderloom.rowsPerTask": "2500"}
    )
    join_key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(busy_key)
    skewed_df = spark.range(0, 40_000, 1, 16).withColumn("key", join_key)
    lookup_df = spark.range(0, 40_000, 8).selectExpr("id AS key", "id * 3 AS value")
    with records_moved(spark) as metrics:
        joined_rows = collect_rows(
            join_lookup(skewed_df, lookup_df, "key", max_broadcast_bytes=100)
        )
    assert_same_rows(
        joined_rows, collect_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    assert metrics["most_in_a_task"] < 12_000
