"""Tests for model accuracy on held-out data, data leakage, and output validity on edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.models import recommendations
from ordermill.models.cancellations import score_cancellations
from ordermill.models.categories import suggest_categories
from ordermill.models.demand import forecast_demand
from ordermill.models.recommendations import TASK_ROWS_SETTING, recommend_products
from ordermill.models.segments import MEASURES, segment_customers
from ordermill.operators.dedup import keep_last
from ordermill.queries import common, estimates
from ordermill.queries.reports import CUSTOMER_VALUE_SQL
from ordermill.session import scoped_settings
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    Stopped,
    bronze_products,
    curated_orders,
    march,
)
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows
from tests.query_plans import measure_peak_shuffle_rows_per_task

# Maps each model query to a SQL predicate that every output row must satisfy.
MODEL_INVARIANTS = {
    estimates.category_demand_forecast: "forecast_orders >= 0 AND forecast_orders < 1e9",
    estimates.cancellation_risk: "cancel_probability BETWEEN 0 AND 1",
    estimates.predict_product_category: "trim(predicted_category) != ''",
    estimates.customer_segments: "segment BETWEEN 0 AND 4",
    estimates.product_recommendations: "recommendation_rank <= 10 AND score BETWEEN 0 AND 2",
}


@pytest.mark.parametrize("query", MODEL_INVARIANTS, ids=lambda query: query.__name__)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, query
):
    assert set(
        collect_rows(query(spark, awkward_tables).selectExpr(MODEL_INVARIANTS[query]))
    ) == {(True,)}
    assert collect_rows(query(spark, empty_tables)) == []


def test_forecast_beats_category_mean_baseline(spark, large_tables):
    sql = """
        SELECT category, count(DISTINCT order_id)
               / (SELECT DATE '2026-01-18' - min(order_date) FROM curated_orders)
        FROM curated_orders WHERE order_date <= '2026-01-17' GROUP BY category"""
    means = dict(fetch_sql_rows(sql, large_tables))
    forecast_pdf = estimates.category_demand_forecast(spark, large_tables).toPandas()
    abs_error = (forecast_pdf.forecast_orders - forecast_pdf.actual_orders).abs().sum()
    assert (
        abs_error
        < 0.7
        * (forecast_pdf.category.map(means) - forecast_pdf.actual_orders).abs().sum()
    )


def test_forecast_follows_weekly_seasonality_without_leakage(spark):
    def seasonal_order_count(day):
        return 6 if day % 7 == 0 else 2

    order_counts = {day: seasonal_order_count(day) for day in range(1, 22)} | {22: 50}
    rows = [
        {"order_id": f"O{day}-{i}", "order_date": march(day)}
        for day in order_counts
        for i in range(order_counts[day])
    ]
    forecast_rows = collect_rows(
        forecast_demand(curated_orders(spark, *rows), march(21), days=7)
    )
    assert sorted(row[1] for row in forecast_rows) == [
        march(day) for day in range(22, 29)
    ]
    for _, forecast_date, actual, predicted in forecast_rows:
        assert actual == order_counts.get(forecast_date.day, 0)
        assert predicted == pytest.approx(
            seasonal_order_count(forecast_date.day), rel=0.05
        )


def test_cancellation_scores_meet_auc_and_calibration_thresholds(spark, large_tables):
    scored_pdf = estimates.cancellation_risk(spark, large_tables).toPandas()
    labelled_pdf = scored_pdf[scored_pdf.order_status.isin(["completed", "cancelled"])]
    scores = labelled_pdf.cancel_probability
    is_cancelled = labelled_pdf.order_status == "cancelled"
    roc_auc = (scores.rank()[is_cancelled].mean() - (is_cancelled.sum() + 1) / 2) / (
        ~is_cancelled
    ).sum()
    assert roc_auc > 0.7
    assert scores.mean() == pytest.approx(is_cancelled.mean(), abs=0.02)


def test_cancellation_score_has_no_target_leakage(spark):
    train_rows = [{}] * 9 + [{"order_status": "cancelled", "category": "Shoes"}] * 3
    test_rows = [
        {"order_date": march(2), "order_status": status}
        for status in ("completed", "cancelled")
    ]
    scored_df = score_cancellations(
        curated_orders(spark, *train_rows, *test_rows), march(2)
    )
    (first_score,), (second_score,) = collect_rows(scored_df, "cancel_probability")
    assert first_score == second_score < 0.25


def test_new_product_category_predictions_meet_accuracy_threshold(spark, large_tables):
    result_pdf = (
        estimates.predict_product_category(spark, large_tables).dropna().toPandas()
    )
    assert (
        len(result_pdf) > 100
        and (result_pdf.given_category == result_pdf.predicted_category).mean() > 0.85
    )


def test_category_prediction_uses_only_name_and_brand(spark):
    products_df = bronze_products(
        spark,
        {"product_name": "Steel Kettle"},
        {"product_id": "P2", "product_name": "Steel Pan"},
        {"product_id": "P3", "product_name": "Steel Spade", "category": "Garden"},
        {"product_id": "P4", "product_name": "steel SPADE X-2", "load_date": DAY_2},
        {"product_id": "P5", "product_name": "Novelty", "category": " ", "brand": None},
    )
    predictions_df = suggest_categories(products_df, F.col("load_date") == DAY_1)
    assert_same_rows(
        predictions_df, [("P4", "Kitchen", "Garden"), ("P5", None, "Kitchen")]
    )
    untrained_predictions_df = suggest_categories(products_df, F.lit(False))
    assert collect_rows(untrained_predictions_df, "predicted_category") == [(None,)] * 5


def test_segments_are_compact_and_cover_every_paying_customer(spark, large_tables):
    segments_df = estimates.customer_segments(spark, large_tables)
    sql = f"""
        SELECT customer_id, {", ".join(MEASURES)} FROM ({CUSTOMER_VALUE_SQL})
        WHERE total_sales > 0 AND isfinite(total_sales)"""
    assert_same_rows(segments_df.drop("segment"), fetch_sql_rows(sql, large_tables))

    customers_pdf = segments_df.toPandas()
    log_features = np.log1p(customers_pdf[list(MEASURES)].to_numpy())
    segments = customers_pdf.segment.to_numpy()
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.97
    assert ((scaled_features - centroids[segments]) ** 2).sum() < 0.35 * (
        scaled_features**2
    ).sum()


def test_customers_with_identical_features_share_a_segment(spark):
    orders_df = curated_orders(spark, {}, {"customer_id": "C2"})
    assert collect_rows(segment_customers(orders_df), "segment") == [(0,), (0,)]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_tables):
    key_cols = ["customer_id", "product_id"]
    orders_df = common.curated_orders(spark, large_tables).dropna(subset=key_cols)
    holdout_df = keep_last(
        orders_df, ["customer_id"], ["order_timestamp", "product_id"]
    ).select(key_cols)
    train_df = orders_df.join(holdout_df, key_cols, "left_anti")
    train_pairs = set(collect_rows(train_df, *key_cols))
    holdout_pairs = set(collect_rows(holdout_df))
    train_customers = {customer for customer, _ in train_pairs}
    best_sellers = [
        product
        for product, _ in Counter(product for _, product in train_pairs).most_common(
            200
        )
    ]
    best_seller_hits = sum(
        product
        in [
            candidate
            for candidate in best_sellers
            if (customer, candidate) not in train_pairs
        ][:10]
        for customer, product in holdout_pairs
        if customer in train_customers
    )
    recommended_pairs = set(collect_rows(recommend_products(train_df), *key_cols))
    assert (
        len(recommended_pairs) == 10 * len(train_customers)
        and not recommended_pairs & train_pairs
    )
    assert len(recommended_pairs & holdout_pairs) > 1.3 * best_seller_hits


@pytest.mark.usefixtures("low_limits")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    catalogue = [f"P{i:02}" for i in range(30)]
    histories = {f"C{i}": rng.sample(catalogue[:8], 1 + i % 5) for i in range(40)}
    histories["wholesaler"] = catalogue[2:]
    # The hub product has 130 low-weight edges, many with tied weights.
    for i in range(130):
        histories |= {
            f"H{i}-{j}": ["hub", f"spoke{i}"] for j in range(2 + (i % 3 == 0))
        }
        histories |= {f"S{i}-{j}": [f"spoke{i}"] for j in range(i % 7)}
    rows = [
        {
            "customer_id": customer,
            "product_id": product,
            "order_timestamp": NOON + timedelta(day),
        }
        for customer, history in histories.items()
        for day, product in enumerate(history * 2)
    ]
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    transitions = defaultdict(Counter)
    for history in histories.values():
        for src, dst in zip(history, history[1:]):
            transitions[src][dst] += 1
            transitions[dst][src] += 1

    def compute_score(history, product):
        confidences = [
            (transitions[src][product] - 1) / (transitions[src].total() + 5)
            for src in history
        ]
        recent_first = enumerate(reversed(confidences), start=1)
        affinity = sum(
            confidence / recency
            for recency, confidence in recent_first
            if confidence > 0
        )
        return (
            affinity / (math.log(len(history)) + 1)
            + 0.6 * buyer_counts[product] / buyer_counts.total()
        )

    curated_df = curated_orders(
        spark, *rows, {"customer_id": None}, {"product_id": None}
    )
    actual_rows = sorted(collect_rows(recommend_products(curated_df, places=3)))
    for customer, history in histories.items():
        scores = {
            product: compute_score(history, product)
            for product in buyer_counts
            if product not in history
        }
        customer_rows = [row for row in actual_rows if row[0] == customer]
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [row[3] for row in customer_rows] == pytest.approx(top_scores, abs=1e-6)
        assert [scores[row[2]] for row in customer_rows] == pytest.approx(
            top_scores, abs=1e-6
        )


def test_candidate_generation_avoids_skew_from_best_seller(spark):
    rows = [
        {"customer_id": f"C{i}", "product_id": product}
        for i in range(3_000)
        for product in ("hub", f"spoke{i % 30}")
    ]
    curated_df = curated_orders(spark, *rows)
    candidate_counts = []
    spark_conf = {
        TASK_ROWS_SETTING: "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def count_and_stop(candidates_df, *_):
        candidate_counts.append(candidates_df.count())
        raise Stopped

    def generate_candidates():
        with patch.object(
            recommendations, "_contenders", count_and_stop
        ), pytest.raises(Stopped):
            recommend_products(curated_df)

    with scoped_settings(spark, spark_conf):
        assert measure_peak_shuffle_rows_per_task(spark, generate_candidates) <= 6_000
    assert candidate_counts == [3_000 * 29]
