"""Tests for the models: holdout accuracy, complete output on edge-case data, and no data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import query_duckdb, data_dir, collect_sorted, stored
from tillhouse.entities import ORDERS, PRODUCTS, TRANSACTIONS
from tillhouse.functions.times import utc_midnight
from tillhouse.models.forecast import forecast_daily_orders
from tillhouse.models.payment_failure import predict_failures
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.plans import models
from tillhouse.sources.dataset import Dataset

APRIL = date(2025, 4, 1)
PRIOR_PURCHASES_SQL = "SELECT DISTINCT customer_id, product_id, category FROM order_facts WHERE order_date < '2025-04-01'"


def is_large_dataset(dataset_dir):
    return dataset_dir == data_dir("sf0.1")


def assert_prediction_quality(predictions, label_col, least_auc, most_bias):
    positives = predictions[label_col].sum()
    negatives = (~predictions[label_col]).sum()
    u_statistic = (
        predictions.probability.rank()[predictions[label_col]].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= least_auc
    assert (
        abs(predictions.probability.mean() - predictions[label_col].mean()) <= most_bias
    )


def test_segments_have_low_within_cluster_variance(spark, shop):
    segments_df = models.customer_segments(spark, shop)
    expected_sql = """SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(*), sum(net)
                FROM order_facts WHERE order_status <> 'cancelled' GROUP BY customer_id ORDER BY ALL"""
    assert collect_sorted(segments_df.drop("segment")) == query_duckdb(
        segments_df, shop, expected_sql
    )
    if is_large_dataset(shop):
        segments_pdf = segments_df.toPandas()
        log_features = np.log1p(
            segments_pdf[["recency_days", "orders", "lifetime_value"]]
            .to_numpy(float)
            .clip(0)
        )
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        centroids = np.array(
            [points[segments_pdf.segment == segment].mean(0) for segment in range(5)]
        )
        assert ((points - centroids[segments_pdf.segment]) ** 2).sum() <= 0.38 * (
            points**2
        ).sum()
        assert (
            ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            == segments_pdf.segment
        ).mean() >= 0.95


def test_identical_customers_share_a_segment(spark):
    orders_df = stored(spark, ORDERS, {}, {"order_id": "o2", "customer_id": "c2"})
    assert collect_sorted(segment_customers(orders_df), "segment") == [(0,), (0,)]


def test_similar_customers_with_one_outlier_yield_five_segments(spark):
    prices = [*(f"{100 + cents / 100:.2f}" for cents in range(300)), "900000"]
    overrides = (
        {"order_id": price, "customer_id": price, "unit_price": price}
        for price in prices
    )
    assert collect_sorted(
        segment_customers(stored(spark, ORDERS, *overrides)), "count(DISTINCT segment)"
    ) == [(5,)]


def test_failure_model_distinguishes_high_cardinality_payment_methods(spark):
    attempts = (
        {
            "payment_method": f"m{method}",
            "payment_status": ["failed", "captured"][method % 2],
            "transaction_ts": day,
        }
        for method in range(68)
        for day in ["2025-03-01"] * (30 if method < 32 else 10) + ["2025-04-01"]
    )
    predictions_df = predict_failures(stored(spark, TRANSACTIONS, *attempts), APRIL)
    assert collect_sorted(
        predictions_df, "count_if(if(failed, probability > 0.8, probability < 0.2))"
    ) == [(68,)]


def test_repeat_purchase_model_coverage_and_accuracy(spark, shop):
    predictions_df = models.repeat_purchase_model(spark, shop)
    expected_sql = """SELECT customer_id, count(*) FILTER (order_date < '2025-04-01') AS n,
                       bool_or(order_month = '2025-04-01'), true
                FROM order_facts GROUP BY customer_id HAVING n > 0 ORDER BY ALL"""
    assert collect_sorted(
        predictions_df, "* EXCEPT (probability)", "probability BETWEEN 0 AND 1"
    ) == query_duckdb(predictions_df, shop, expected_sql)
    if is_large_dataset(shop):
        assert_prediction_quality(
            predictions_df.toPandas(), "bought_again", least_auc=0.68, most_bias=0.12
        )


def test_payment_failure_model_coverage_and_accuracy(spark, shop):
    predictions_df = models.payment_failure_model(spark, shop)
    expected_sql = """SELECT transaction_id, payment_status = 'failed', true FROM stored_transactions
                  WHERE transaction_ts >= '2025-04-01' AND payment_status IS NOT NULL ORDER BY ALL"""
    assert collect_sorted(
        predictions_df, "transaction_id", "failed", "probability BETWEEN 0 AND 1"
    ) == query_duckdb(predictions_df, shop, expected_sql)
    if is_large_dataset(shop):
        assert_prediction_quality(
            predictions_df.toPandas(), "failed", least_auc=0.72, most_bias=0.05
        )


def test_forecast_beats_recent_mean_baseline(spark, shop):
    forecast_df = models.daily_orders_forecast(spark, shop)
    daily_rows = query_duckdb(
        forecast_df,
        shop,
        """SELECT forecast_orders, actual_orders, count(*) FILTER (f.order_date = r.order_date),
                  count(*) FILTER (DATE '2025-04-17' - f.order_date BETWEEN 1 AND 28) / 28
           FROM result r JOIN order_facts f USING (category) GROUP BY category, r.order_date, 1, 2""",
    )
    expected_count_sql = "SELECT 14 * count(DISTINCT category) FROM order_facts WHERE order_date < '2025-04-17'"
    assert [(len(daily_rows),)] == query_duckdb(forecast_df, shop, expected_count_sql)
    assert all(
        0 <= predicted < np.inf and actual == true_count
        for predicted, actual, true_count, _ in daily_rows
    )
    if is_large_dataset(shop):
        predicted, actual, _, recent_mean = np.array(daily_rows).T
        assert abs(predicted - actual).sum() <= 0.85 * abs(recent_mean - actual).sum()


def test_recommendations_beat_best_seller_baseline(spark):
    dataset_dir = data_dir("sf0.1")
    ((hits, best_seller_hits, personalized_ratio),) = query_duckdb(
        models.product_recommendations(spark, dataset_dir),
        dataset_dir,
        f"""WITH owned AS ({PRIOR_PURCHASES_SQL} AND product_id IS NOT NULL),
            popular AS (SELECT product_id, count(*) AS buyers FROM owned GROUP BY ALL),
            best_sellers AS (
                SELECT customer_id, min_by(product_id, (-buyers, product_id), 10) AS plain
                FROM (FROM (SELECT DISTINCT customer_id FROM owned), popular)
                ANTI JOIN owned USING (customer_id, product_id) GROUP BY ALL),
            lists AS (SELECT customer_id, list(product_id ORDER BY place) AS own FROM result GROUP BY ALL),
            later AS (
                SELECT customer_id, list(product_id) AS bought FROM order_facts
                WHERE order_date >= '2025-04-01' GROUP BY ALL)
            SELECT count_if(own && bought), count_if(plain && bought), avg((own <> plain)::INTEGER)
            FROM best_sellers LEFT JOIN lists USING (customer_id) LEFT JOIN later USING (customer_id)""",
    )
    assert hits >= best_seller_hits and personalized_ratio >= 0.5


def test_recommendations_are_top_scoring_unpurchased_products(
    spark, odd_shop, either_route
):
    score_lists = query_duckdb(
        models.product_recommendations(spark, odd_shop),
        odd_shop,
        f"""WITH owned AS ({PRIOR_PURCHASES_SQL} AND product_id IS NOT NULL),
            popular AS (
                SELECT product_id, category, count(*) AS n, sum(n) OVER (PARTITION BY category) AS shelf,
                       sum(n) OVER () AS everything
                FROM owned GROUP BY product_id, category),
            scored AS (
                SELECT customer_id, p.product_id,
                       count(*) FILTER (o.category IS NOT DISTINCT FROM p.category) * n / shelf
                       + 3 * n / everything AS score
                FROM owned o, popular p GROUP BY customer_id, p.product_id, n, shelf, everything
                HAVING NOT bool_or(o.product_id = p.product_id))
            SELECT list(score ORDER BY place) FILTER (place IS NOT NULL), list(score ORDER BY score DESC)[:10]
            FROM scored FULL JOIN result USING (customer_id, product_id) GROUP BY customer_id""",
    )
    assert score_lists and all(
        actual == pytest.approx(expected) for actual, expected in score_lists
    )


def test_empty_input_yields_no_recommendations(spark):
    assert recommend(stored(spark, ORDERS), stored(spark, PRODUCTS), APRIL).isEmpty()


ORDER_MODELS = {
    "repeat": lambda orders_df, _: predict_repeat_purchases(orders_df, APRIL).select(
        "customer_id", F.round("probability", 6)
    ),
    "forecast": lambda orders_df, products_df: forecast_daily_orders(
        orders_df, products_df, APRIL
    ).select("category", "order_date", F.round("forecast_orders", 6)),
    "recommend": lambda orders_df, products_df: recommend(
        orders_df, products_df, APRIL
    ),
}


@pytest.mark.parametrize("model", ORDER_MODELS)
def test_no_leakage_from_future_orders_or_statuses(spark, odd_shop, model):
    dataset = Dataset(spark, odd_shop)
    orders_df = dataset.stored(ORDERS)
    products_df = dataset.stored(PRODUCTS)
    history_df = orders_df.where(col("order_ts") < utc_midnight(APRIL)).drop(
        "order_status", "updated_at"
    )
    assert collect_sorted(
        ORDER_MODELS[model](history_df, products_df)
    ) == collect_sorted(ORDER_MODELS[model](orders_df, products_df))


def test_no_leakage_from_future_payment_outcomes(spark, odd_shop):
    payments_df = (
        Dataset(spark, odd_shop)
        .stored(TRANSACTIONS)
        .dropna(subset=["payment_status"])
        .drop("updated_at")
    )
    altered_status = when(
        col("transaction_ts") < utc_midnight(APRIL), col("payment_status")
    ).otherwise("failed")
    baseline, altered = (
        collect_sorted(
            predict_failures(df, APRIL), "transaction_id", "round(probability, 6)"
        )
        for df in (
            payments_df,
            payments_df.withColumn("payment_status", altered_status),
        )
    )
    assert baseline and baseline == altered
