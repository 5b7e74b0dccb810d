"""Forecast daily order counts per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from tillhouse.functions.times import utc_midnight, utc_date
from tillhouse.operators.joins import join_dimension

# Exponential decay factor: the weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.85


def forecast_daily_orders(
    orders_df: DataFrame,
    products_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily forecast and actual orders from ``start_date`` for each category with order history.

    The forecast is the category's exponentially smoothed weekly volume times the weekday's share of weekly orders.
    Weekday shares are computed across all categories, because they are too noisy for a small category alone.
    """
    orders_df = orders_df.filter(
        col("order_ts") < utc_midnight(start_date + timedelta(horizon_days))
    )
    daily_counts_df = (
        join_dimension(orders_df, products_df, "product_id", "category")
        .dropna(subset=["category"])
        .groupBy(
            "category", datediff(utc_date("order_ts"), lit(start_date)).alias("day")
        )
        .agg(expr("count(*) AS actual_orders"))
    )
    history_df = daily_counts_df.filter("day < 0").selectExpr(
        "*", "(-day - 1) DIV 7 AS weeks_ago"
    )
    weekday_shares = ", ".join(
        f"sum(if(pmod(day, 7) = {n}, actual_orders, 0)) / sum(actual_orders)"
        for n in range(7)
    )
    # Normalize by the total weight of the weeks since the first order, so a short history is not read as low demand.
    total_weight = (
        f"(1 - pow({_WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {_WEEKLY_DECAY})"
    )
    global_stats_df = history_df.selectExpr(
        f"struct(array({weekday_shares}) AS shares, {total_weight} AS weight)"
    )
    return (
        history_df.groupBy("category")
        .agg(
            expr(
                f"sum(actual_orders * pow({_WEEKLY_DECAY}, weeks_ago)) AS weighted_orders"
            )
        )
        .select("*", global_stats_df.scalar().alias("shop"))
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS day")
        .join(daily_counts_df, ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(start_date), "day").alias("order_date"),
            expr("coalesce(actual_orders, 0) AS actual_orders"),
            expr(
                "weighted_orders / shop.weight * shop.shares[pmod(day, 7)] AS forecast_orders"
            ),
        )
    )
