"""Tests that compare sketch-based approximations with exact results."""

from __future__ import annotations

import pytest

from tests.support import query_duckdb
from tillhouse.plans import reports


def assert_close(pairs):
    """Assert that 95% of estimates are within 5% or 2 of the exact value, all within 15% or 3, and zeros are exact."""
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
    assert all(
        abs(estimate - exact) <= (exact and max(0.15 * exact, 3))
        for estimate, exact in pairs
    )


def test_funnel_estimates_are_within_tolerance(spark, shop):
    rows = query_duckdb(
        reports.approx_funnel_sessions(spark, shop),
        shop,
        """SELECT max(events) = count(event_id), max(approx_sessions), count(DISTINCT session_id),
                  max(approx_customers), count(DISTINCT customer_id)
           FROM (FROM result UNION ALL BY NAME SELECT *, event_ts::DATE AS event_date FROM stored_events)
           GROUP BY event_date, event_type, device_type""",
    )
    assert all(row[0] for row in rows)
    assert_close([row[1:3] for row in rows])
    assert_close([row[3:5] for row in rows])


def test_active_buyer_estimates_are_within_tolerance(spark, shop):
    estimates_df = reports.approx_active_buyers(spark, shop)
    daily_sql = "SELECT state, order_date, {} FROM {} GROUP BY ALL ORDER BY ALL"
    assert query_duckdb(
        estimates_df, shop, daily_sql.format("sum(orders)", "result")
    ) == query_duckdb(estimates_df, shop, daily_sql.format("count(*)", "order_facts"))
    for window_days in (1, 7, 30):
        exact_sql = f"""SELECT count(DISTINCT customer_id) FROM order_facts f
                    WHERE f.state IS NOT DISTINCT FROM r.state
                      AND r.order_date - f.order_date BETWEEN 0 AND {window_days - 1}"""
        assert_close(
            query_duckdb(
                estimates_df,
                shop,
                f"SELECT buyers_{window_days}d, ({exact_sql}) FROM result r",
            )
        )


def test_quantiles_are_observed_values_within_rank_error(spark, shop):
    groups = query_duckdb(
        reports.approx_order_value_quantiles(spark, shop),
        shop,
        """SELECT list(net ORDER BY net) FILTER (net IS NOT NULL), max(orders), max(p50), max(p90), max(p99)
           FROM (FROM result UNION ALL BY NAME FROM order_facts) GROUP BY order_month, category""",
    )
    for net_amounts, order_count, *estimates in groups:
        assert order_count == len(net_amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                rank for rank, net in enumerate(net_amounts, start=1) if net == estimate
            )
            assert any(
                abs(rank - quantile * order_count) <= 0.002 * order_count + 1
                for rank in ranks
            )


@pytest.mark.parametrize("field", ["customer_id", "product_id", "session_id"])
def test_hot_keys_match_exact_frequent_values(spark, shop, field):
    hot_keys_df = (
        reports.approx_hot_keys(spark, shop)
        .filter(f"field_name = '{field}'")
        .drop("field_name")
    )
    exact_sql = f"""SELECT trim({field}, ' ') AS id, count(*) AS n, sum(n) OVER () AS total FROM raw_events
                WHERE id <> '' GROUP BY id QUALIFY n >= 0.005 * total ORDER BY ALL"""
    assert query_duckdb(hot_keys_df, shop, "FROM result ORDER BY ALL") == query_duckdb(
        hot_keys_df, shop, exact_sql
    )
