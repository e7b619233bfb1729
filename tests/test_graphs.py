"""Tests of co-occurrence, PageRank and connected components against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.queries import product_basket_centrality
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Cooccurrence
from tests.support import assert_same_rows, make_df, collect_rows, collect_sql_rows


def pair_weights(groups):
    return Counter(pair for group in groups for pair in permutations(set(group), 2))


def centrality(groups, iterations):
    """Return (item, degree, PageRank score) for each item with at least one edge."""
    weights = pair_weights(groups)
    degree = Counter(item for item, _ in weights)
    weighted_degree = Counter()
    for (item, _), weight in weights.items():
        weighted_degree[item] += weight
    scores = {item: 1 / len(weighted_degree) for item in weighted_degree}
    for _ in range(iterations):
        contributions = defaultdict(float)
        for (item, neighbour), weight in weights.items():
            contributions[neighbour] += scores[item] * weight / weighted_degree[item]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    return [(item, degree[item], score) for item, score in scores.items()]


@pytest.fixture(scope="module")
def groups():
    """Return groups of varied size, with duplicates, large overlapping groups and an isolated item."""
    rng = random.Random(1)
    random_groups = [
        rng.choices(range(60), k=size) for size in [1, 2, 2, 3, 5] * 12 + [30, 40, 90]
    ]
    return [*random_groups, random_groups[-2], [100], [101, 102], [101, 102]]


@pytest.fixture
def cooccurrence(spark, groups, as_if_large):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return Cooccurrence(make_df(spark, rows, "g int, i int"), ["g"], "i", tile_items=7)


def test_repeated_pairs(cooccurrence, groups):
    item_counts = Counter(item for group in groups for item in set(group))
    expected = [
        (a, b, pair_count, item_counts[a], item_counts[b])
        for (a, b), pair_count in pair_weights(groups).items()
        if a < b and pair_count >= 2
    ]
    assert_same_rows(collect_rows(cooccurrence.repeated_pairs()), expected)


def test_neighbour_counts(cooccurrence, groups):
    expected = [row[:2] for row in centrality(groups, iterations=0)]
    assert_same_rows(collect_rows(cooccurrence.neighbour_counts()), expected)


@pytest.mark.parametrize("direct_link_items", [1, 4, 1000])
def test_pagerank_is_independent_of_direct_link_threshold(
    cooccurrence, groups, direct_link_items
):
    scores_df = cooccurrence.pagerank(6, 0.85, direct_link_items)
    assert_same_rows(
        collect_rows(scores_df),
        [(item, score) for item, _, score in centrality(groups, 6)],
    )


def test_large_group_avoids_quadratic_pair_expansion(spark):
    large_group_df = spark.range(100_000).select(
        F.lit(0).alias("g"), F.col("id").alias("i")
    )
    pair_df = make_df(spark, [(1, 5), (1, 7)], "g int, i long")
    graph = Cooccurrence(large_group_df.union(pair_df), ["g"], "i")
    assert collect_rows(graph.repeated_pairs()) == [(5, 7, 2, 2, 2)]
    assert collect_rows(graph.neighbour_counts().select("neighbours").distinct()) == [
        (99_999,)
    ]
    assert graph.pagerank(2, 0.85).agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_basket_centrality(spark, any_shop):
    sql = """SELECT list(product_id)
        FROM (SELECT customer_id, date, city, product_id FROM shop_orders)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY customer_id, date, city"""
    baskets = [basket for (basket,) in collect_sql_rows(sql, any_shop)]
    assert_same_rows(
        collect_rows(product_basket_centrality(spark, any_shop)),
        centrality(baskets, 20),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chain_star_and_self_loop(spark, shuffled):
    chain_nodes = (
        random.Random(2).sample(range(500), 500) if shuffled else list(range(500))
    )
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (3000, 3000)]
    expected = [(node, 0) for node in range(1, 500)]
    expected += [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert_same_rows(
        collect_rows(connected_components(make_df(spark, edges, "a int, b int"))),
        expected,
    )
