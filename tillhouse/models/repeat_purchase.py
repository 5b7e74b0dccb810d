"""Predict which existing customers will order again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from tillhouse.functions.times import utc_midnight, utc_date
from tillhouse.models.classifier import fit_predict_proba

_FEATURES = ("recent_days", "active_days")


def predict_repeat_purchases(
    orders_df: DataFrame, cutoff_date: date, horizon_days: int = 30
) -> DataFrame:
    """Return each prior buyer's ``probability`` of ordering within the horizon from ``cutoff_date``, with the label.

    The model is trained on a snapshot from one horizon earlier, whose labels are already known. Features use
    only order timestamps, because order status may be updated after the cutoff and would leak future data.
    """
    train_df = _build_buyer_features(
        orders_df, cutoff_date - timedelta(days=horizon_days), horizon_days
    )
    scored_df = fit_predict_proba(
        _build_buyer_features(orders_df, cutoff_date, horizon_days),
        train_df,
        _FEATURES,
        "bought_again",
    )
    return scored_df.select(
        "customer_id", "prior_orders", "bought_again", "probability"
    )


def _build_buyer_features(
    orders_df: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build labels and features for buyers before ``as_of_date``: log order-day counts over one and two horizons."""
    daily_orders_df = (
        orders_df.filter(
            col("order_ts") < utc_midnight(as_of_date + timedelta(days=horizon_days))
        )
        .groupBy(
            "customer_id",
            datediff(lit(as_of_date), utc_date("order_ts")).alias("days_ago"),
        )
        .agg(expr("count(*) AS orders"))
    )
    return (
        daily_orders_df.groupBy("customer_id")
        .agg(
            expr("sum(orders) FILTER (WHERE days_ago > 0) AS prior_orders"),
            expr("bool_or(days_ago <= 0) AS bought_again"),
            expr(
                f"ln(1 + count_if(days_ago BETWEEN 1 AND {horizon_days})) AS recent_days"
            ),
            expr(
                f"ln(1 + count_if(days_ago BETWEEN 1 AND {2 * horizon_days})) AS active_days"
            ),
        )
        .filter("prior_orders > 0")
    )
