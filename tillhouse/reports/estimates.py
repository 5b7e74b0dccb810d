"""Approximate dashboard metrics from mergeable sketches, which are much cheaper to shuffle than raw IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from tillhouse.functions.money import net_revenue
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.joins import join_dimension

# HyperLogLog with 2^14 registers: at most 16 KiB, a standard error of 0.8%, and nearly exact for small sets.
_HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of the non-null values. Values are prefixed because the sketch ignores empty strings."""
    return expr(f"hll_sketch_agg('#' || `{col_name}`, {_HLL_LG_CONFIG_K})")


def estimate_funnel_metrics(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions and customers per day, funnel step and device."""
    return events.groupBy(
        utc_date("event_ts").alias("event_date"), "event_type", "device_type"
    ).agg(
        expr("count(*) AS events"),
        hll_sketch_estimate(_build_hll_sketch("session_id")).alias("approx_sessions"),
        hll_sketch_estimate(_build_hll_sketch("customer_id")).alias("approx_customers"),
    )


def build_daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of customer IDs (``buyers``) per state and day."""
    return (
        join_dimension(orders, customers, "customer_id", "state")
        .groupBy("state", utc_date("order_ts").alias("order_date"))
        .agg(
            expr("count(*) AS orders"), _build_hll_sketch("customer_id").alias("buyers")
        )
    )


def estimate_active_buyers(
    sketches: DataFrame, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows, using only the output of :func:`build_daily_buyer_sketches`."""
    state_window = Window.partitionBy("state").orderBy(unix_date("order_date"))
    estimates = {
        f"buyers_{days}d": hll_sketch_estimate(
            hll_union_agg("buyers").over(state_window.rangeBetween(1 - days, 0))
        )
        for days in lookback_days
    }
    return sketches.withColumns(estimates).select(
        "state", "order_date", "orders", *estimates
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    products: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate net order value quantiles per month and category, with relative rank error at most ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        net_revenue(), list(quantiles.values()), accuracy
    )
    return (
        join_dimension(orders, products, "product_id", "category")
        .groupBy(utc_month("order_ts").alias("order_month"), "category")
        .agg(expr("count(*) AS orders"), approx_quantiles.alias("found"))
        .withColumns(
            {name: get("found", index) for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find heavy hitters, such as bot IDs, that make up at least ``min_support`` of a string column's non-null values.

    A Misra-Gries sketch with ``2 / min_support`` counters finds candidates with no false negatives. A second scan
    counts only those candidates, so the shuffle size does not grow with the column's cardinality.
    """
    # At most ``2 / min_support`` rows per column, regardless of the input size.
    candidates = (
        df.stat.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "candidate_field", "found")
        .selectExpr("candidate_field", "explode(found) AS key_value")
    )
    return (
        df.unpivot([], list(columns), "field_name", "value")
        .dropna()
        .join(
            broadcast(candidates),
            expr("field_name = candidate_field AND value = key_value"),
            "left",
        )
        .groupBy("field_name", "key_value")
        .agg(expr("count(*) AS approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("field_name"))
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= {min_support}BD * total_rows"
        )
    )
