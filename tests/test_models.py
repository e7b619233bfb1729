"""Tests for ML model coverage, prediction quality and leakage from the holdout period."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.analytics.duckdb_sql import CUSTOMER_RFM_SCORES
from orderloom.functions.duckdb_sql import ENRICHED
from orderloom.models import queries
from orderloom.models.clusters import cluster_customers
from orderloom.models.forecast import forecast_daily_row_counts
from orderloom.models.holdout import cutoff_date
from orderloom.models.recommendations import PRIOR_PRODUCTS, recommend
from orderloom.models.return_risk import train_return_risk
from orderloom.models.unusual_customers import rank_unusual_customers
from orderloom.operators.enrich import enrich
from orderloom.schema import RETURNS_LOG_SCHEMA
from orderloom.sources import shop
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    make_order,
    make_orders_df,
    records_moved,
    collect_rows,
    collect_sql_rows,
)

PURCHASES_SQL = """
    SELECT customer_id, product_id, date <= max(date) OVER () - 90 AS is_history FROM shop_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL"""
REGION_DAILY_REVENUE_SQL = f"""
    SELECT region, date, coalesce(sum(revenue), 0) FROM {ENRICHED}
    WHERE region IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""


def area_under_roc(labels, scores):
    is_positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(ranks) - n_pos)
    )


def load_purchase_split(data_dir):
    """Return the products each customer purchased in the training and holdout periods."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_history in collect_sql_rows(PURCHASES_SQL, data_dir):
        (train if is_history else holdout)[customer].add(product)
    return train, holdout


def offers_by_customer(recommendations_df):
    recommendations = defaultdict(list)
    for customer, position, product in sorted(collect_rows(recommendations_df)):
        recommendations[customer].append(product)
        assert position == len(recommendations[customer])
    return recommendations


def test_return_risk_scores_every_holdout_row(spark, any_shop):
    sql = f"""SELECT order_id, date, customer_id, product_id, is_returned FROM {ENRICHED}
        WHERE date > (SELECT max(date) - 90 FROM shop_orders)"""
    scored = collect_rows(queries.return_risk_scores(spark, any_shop))
    assert_same_rows([row[:-1] for row in scored], collect_sql_rows(sql, any_shop))
    assert all(0 <= row[-1] <= 1 for row in scored)


def test_return_risk_meets_auc_and_calibration_thresholds(spark, medium_shop):
    *_, labels, scores = zip(
        *collect_rows(queries.return_risk_scores(spark, medium_shop))
    )
    assert area_under_roc(labels, scores) >= 0.7
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.015)


def test_return_risk_training_avoids_skew_on_hot_customer_key(
    spark, tmp_path, as_if_large
):
    orders = [
        make_order(customer_id="reseller" if n % 4 else f"C{n}") for n in range(4000)
    ]
    with records_moved(spark) as metrics:
        train_return_risk(
            enrich(make_orders_df(spark, orders)), str(tmp_path / "model")
        )
    assert 0 < metrics["most_in_a_task"] < 1000


def test_repeat_purchase_scores_every_known_customer(spark, any_shop):
    sql = """
        SELECT customer_id, max(date) FILTER (date <= cutoff) AS last_date, max(date > cutoff)::INT
        FROM (SELECT *, max(date) OVER () - 90 AS cutoff FROM shop_orders
            WHERE customer_id IS NOT NULL)
        GROUP BY 1 HAVING last_date IS NOT NULL"""
    scored = collect_rows(queries.repeat_purchase_scores(spark, any_shop))
    assert_same_rows([row[:-1] for row in scored], collect_sql_rows(sql, any_shop))
    assert all(0 <= row[-1] <= 1 for row in scored)


def test_repeat_purchase_meets_auc_and_calibration_thresholds(spark, medium_shop):
    *_, labels, scores = zip(
        *collect_rows(queries.repeat_purchase_scores(spark, medium_shop))
    )
    assert area_under_roc(labels, scores) >= 0.82
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.03)


def test_forecast_covers_every_known_region_for_four_weeks(spark, any_shop):
    daily_revenue = index_by_key(
        collect_sql_rows(REGION_DAILY_REVENUE_SQL, any_shop), 2
    )
    cutoff = max((day for _, day in daily_revenue), default=date.max) - timedelta(28)
    regions = {region for region, day in daily_revenue if day <= cutoff}
    forecast = index_by_key(
        collect_rows(queries.regional_revenue_forecast(spark, any_shop)), 2
    )

    assert forecast.keys() == {
        (r, cutoff + timedelta(n)) for r in regions for n in range(1, 29)
    }
    for key, (actual, predicted) in forecast.items():
        assert (actual,) == daily_revenue.get(key, (0,))
        assert isfinite(predicted) and predicted >= 0


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_shop):
    daily_revenue = index_by_key(
        collect_sql_rows(REGION_DAILY_REVENUE_SQL, medium_shop), 2
    )
    cutoff = max(day for _, day in daily_revenue) - timedelta(28)
    error = naive_error = 0
    for region, day, actual, predicted in collect_rows(
        queries.regional_revenue_forecast(spark, medium_shop)
    ):
        same_weekday = cutoff - timedelta((cutoff - day).days % 7)
        error += abs(predicted - float(actual))
        naive_error += abs(
            float(daily_revenue.get((region, same_weekday), (0,))[0] - actual)
        )
    assert error < 0.9 * naive_error


def test_row_count_forecast_captures_weekly_and_yearly_seasonality():
    counts_with_weekly_peak = {
        days_ago: 20 if days_ago % 7 == 0 else 10 for days_ago in range(500)
    }
    assert forecast_daily_row_counts(counts_with_weekly_peak, 7) == pytest.approx(
        [10] * 6 + [20]
    )

    counts_with_yearly_peak = {
        days_ago: 30 if 336 <= days_ago < 350 else 10 for days_ago in range(500)
    }
    forecast = forecast_daily_row_counts(counts_with_yearly_peak, 28)
    assert (forecast[0], forecast[20]) == pytest.approx((10, 30))


def test_recommendations_fill_top_n_with_known_unpurchased_products(spark, any_shop):
    train, _ = load_purchase_split(any_shop)
    products = set().union(*train.values())
    recommendations = offers_by_customer(
        queries.product_recommendations(spark, any_shop)
    )

    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        recommended = set(recommendations[customer])
        assert recommended <= products and not recommended & purchased
        assert (
            len(recommendations[customer])
            == len(recommended)
            == min(10, len(products) - len(purchased))
        )


def test_recommendations_outperform_popularity_baseline(spark, medium_shop):
    train, holdout = load_purchase_split(medium_shop)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = offers_by_customer(
        queries.product_recommendations(spark, medium_shop)
    )

    def recommend_best_sellers(customer):
        return islice((p for p in best_sellers if p not in train[customer]), 10)

    def count_hits(recommender):
        return sum(
            not holdout[customer].isdisjoint(recommender(customer))
            for customer in train
        )

    assert count_hits(recommendations.get) >= 1.1 * count_hits(recommend_best_sellers)


@pytest.mark.usefixtures("as_if_large")
def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = random.Random(5)
    purchases = {
        f"C{n}": {int(rng.paretovariate(0.4)) % 60 for _ in range(n * n)}
        for n in range(1, 25)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    sub_category_counts = Counter(product % 4 for product in buyer_counts.elements())

    def get_top_three(products):
        def score(candidate):
            affinity = (
                sum(p % 4 == candidate % 4 for p in products)
                / sub_category_counts[candidate % 4]
            )
            return (affinity + PRIOR_PRODUCTS / buyer_counts.total()) * buyer_counts[
                candidate
            ]

        ranked = sorted(buyer_counts.keys() - products, key=lambda p: (-score(p), p))
        return [f"P{product:02}" for product in ranked[:3]]

    rows = [
        make_order(customer_id=customer, product_id=f"P{p:02}", sub_category=str(p % 4))
        for customer, products in purchases.items()
        for p in products
    ]
    recommendations = offers_by_customer(
        recommend(make_orders_df(spark, rows), n=3, page_places=6)
    )
    for customer, products in purchases.items():
        assert recommendations[customer] == get_top_three(products)


def test_recommends_the_only_unpurchased_product(spark):
    rows = [make_order(customer_id="big", product_id=f"P{n:02}") for n in range(40)]
    rows += [make_order(customer_id="small", product_id="rare", sub_category=None)]
    assert offers_by_customer(recommend(make_orders_df(spark, rows)))["big"] == ["rare"]


@pytest.mark.parametrize(
    ("query", "held_out_days", "outcome", "altered"),
    [
        (queries.return_risk_scores, 90, "is_returned", {"returned": "Yes"}),
        (
            queries.repeat_purchase_scores,
            90,
            "ordered_again",
            {"customer_id": "newcomer"},
        ),
        (
            queries.regional_revenue_forecast,
            28,
            "actual_revenue",
            {"units": 99, "region": "New"},
        ),
        (queries.product_recommendations, 90, "", {"product_id": "novelty"}),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_shop, tmp_path, query, held_out_days, outcome, altered
):
    orders_df = shop.orders(spark, small_shop)
    is_holdout = F.col("date") > cutoff_date(orders_df, held_out_days)
    holdout_overrides = {
        c: F.when(is_holdout, value).otherwise(F.col(c)) for c, value in altered.items()
    }
    orders_df.withColumns(holdout_overrides).write.parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path)).drop(outcome)),
        collect_rows(query(spark, small_shop).drop(outcome)),
    )


def test_clusters_cover_every_customer(spark, any_shop):
    sql = f"SELECT customer_id, recency_days, order_days, revenue FROM ({CUSTOMER_RFM_SCORES})"
    clustered = collect_rows(queries.customer_clusters(spark, any_shop))
    assert_same_rows([row[:-1] for row in clustered], collect_sql_rows(sql, any_shop))
    assert {row[-1] for row in clustered} == set(range(5) if clustered else [])


def test_clusters_explain_most_of_the_variance(spark, medium_shop):
    clustered = np.array(
        [row[1:] for row in collect_rows(queries.customer_clusters(spark, medium_shop))]
    )
    log_features = np.log1p(clustered[:, :3].astype(float).clip(0))
    cluster_ids = clustered[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    members = [points[cluster_ids == cluster_id] for cluster_id in range(5)]
    assert (
        sum(((m - m.mean(axis=0)) ** 2).sum() for m in members)
        <= 0.37 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("alike", "kinds"), [(1, 1), (200, 1), (200, 3), (200, 5), (200, 6)]
)
def test_cluster_count_matches_distinct_feature_vectors_up_to_k(spark, alike, kinds):
    units = [1] * alike + [1000, 1001, 1002, 10**9, 1003][: kinds - 1]
    rows = [make_order(customer_id=f"C{n}", units=u) for n, u in enumerate(units)]
    clustered = collect_rows(cluster_customers(enrich(make_orders_df(spark, rows))))
    assert len({row[-2:] for row in clustered}) == kinds
    assert len({row[-1] for row in clustered}) == min(kinds, 5)


def test_every_customer_is_ranked_by_anomaly_score(spark, any_shop):
    sql = "SELECT customer_id, count(*) FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1"
    ranked = (
        queries.unusual_customer_scores(spark, any_shop).orderBy("position").collect()
    )
    assert_same_rows(
        [(row.customer_id, row.n_rows) for row in ranked],
        collect_sql_rows(sql, any_shop),
    )
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.score >= b.score >= 0 for a, b in zip(ranked, ranked[1:]))


def test_injected_anomalies_outrank_buyers_of_high_return_categories(spark):
    def make_customer_orders(customer, returns_per_ten, **overrides):
        flags = ["Yes" if n % 10 < returns_per_ten else "No" for n in range(20)]
        return [
            make_order(
                order_id=f"{customer}-{n}",
                customer_id=customer,
                returned=flag,
                **overrides,
            )
            for n, flag in enumerate(flags)
        ]

    rows = [row for n in range(30) for row in make_customer_orders(f"home{n}", n % 3)]
    rows += [
        row
        for n in range(30)
        for row in make_customer_orders(f"shoes{n}", 7 + n % 3, category="Shoes")
    ]
    rows += make_customer_orders("returner", 8) + make_customer_orders(
        "haggler", 1, discount=Decimal("0.6")
    )
    rows += make_customer_orders("claimer", 2)
    return_entries = [
        {"entry_id": n, "order_id": f" CLAIMER-{n}", "units_returned": 5}
        for n in (0, 1, 10)
    ]
    ranked_df = rank_unusual_customers(
        enrich(make_orders_df(spark, rows)),
        make_df(spark, return_entries, RETURNS_LOG_SCHEMA),
    )
    assert dict(
        collect_rows(
            ranked_df.where("position <= 3").select("customer_id", "main_signal")
        )
    ) == {
        "returner": "returns",
        "haggler": "discounts",
        "claimer": "overclaims",
    }
