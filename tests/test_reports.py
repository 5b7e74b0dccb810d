"""Report tests on small inputs with hand-computed results, covering ties, nulls and time range boundaries."""

from __future__ import annotations

from datetime import date

from tests.support import records, collect_sorted, stored, parse_utc
from tillhouse.audits.deliveries import late_rows
from tillhouse.entities import ORDERS, PRODUCTS, TRANSACTIONS
from tillhouse.plans.reports import relocated_sales
from tillhouse.reports.customers import compute_rfm_scores
from tillhouse.reports.history import compute_status_durations
from tillhouse.reports.payments import find_double_charges, compute_retry_outcomes
from tillhouse.reports.sales import rolling_sales


def may_date(day):
    return date(2025, 5, day)


def make_overrides(entity, columns, *rows):
    """Build one dict of field overrides per row, with sequential keys unless ``columns`` includes the entity key."""
    return [
        {entity.key: f"{index:02d}"} | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    ]


def make_entity_df(spark, entity, columns, *rows):
    return stored(spark, entity, *make_overrides(entity, columns, *rows))


def timestamp_at(time):
    return f"2025-05-01T{time}"


def test_rolling_sales_use_seven_day_window_and_reset_month_to_date(spark):
    order_rows = [
        ("2025-04-29", "c1", "p1"),
        ("2025-04-30", "c1", "p1"),
        ("2025-05-07", "c2", "p1"),
    ]
    orders_df = make_entity_df(
        spark,
        ORDERS,
        "order_ts customer_id product_id",
        *order_rows,
        ("2025-05-01", "c1", None),
    )
    assert collect_sorted(rolling_sales(orders_df, stored(spark, PRODUCTS, {}))) == [
        (None, may_date(1), 10, 10, 10, 1),
        ("kitchen", date(2025, 4, 29), 10, 10, 10, 1),
        ("kitchen", date(2025, 4, 30), 10, 20, 20, 1),
        *(("kitchen", may_date(day), 0, 20, 0, 1) for day in range(1, 6)),
        ("kitchen", may_date(6), 0, 10, 0, 1),
        ("kitchen", may_date(7), 10, 10, 10, 1),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    orders_df = make_entity_df(
        spark,
        ORDERS,
        "customer_id order_ts unit_price order_status",
        ("a", "2025-05-01", "10", "paid"),
        ("b", "2025-05-01", "30", "CANCELLED"),
        ("c", "2025-05-01", "5", "paid"),
        ("c", "2025-05-02", "5", "paid"),
        ("d", "2025-05-03", "20", "paid"),
        ("d", "2025-05-09", "99", "cancelled"),
        ("e", "2025-05-09", "99", None),
    )
    scores = collect_sorted(
        compute_rfm_scores(orders_df),
        "customer_id",
        "recency_score",
        "frequency_score",
        "value_score",
    )
    assert scores == [("a", 1, 1, 1), ("b", 1, 1, 4), ("c", 3, 4, 1), ("d", 4, 1, 3)]


def test_late_rows_precede_watermark_and_count_as_unseen_if_new(spark):
    overrides = make_overrides(
        ORDERS,
        "batch_date order_id updated_at quantity",
        (may_date(6), "equal", "2025-05-05", "1"),
        (may_date(6), "o1", "2025-05-04", "1"),
        (may_date(6), "news", "2025-05-04", "1"),
        (may_date(6), "undated", None, "1"),
        (may_date(6), "rejected", "2025-05-20", "0"),
        (may_date(6), "fresh", "2025-05-06", "1"),
        (may_date(7), "news", "2025-05-04", "1"),
        (may_date(7), "news", "2025-05-05", "1"),
        (may_date(7), "bad news", "2025-05-05", "0"),
    )
    audit_df = late_rows(
        records(spark, ORDERS, *overrides),
        stored(spark, ORDERS, {"updated_at": "2025-05-05"}),
        ORDERS,
    )
    assert collect_sorted(audit_df) == [
        (may_date(6), parse_utc("2025-05-05"), 6, 2, 1, 1),
        (may_date(7), parse_utc("2025-05-06"), 3, 3, 1, 0),
    ]


def test_status_duration_spans_first_version_to_next_transition(spark):
    overrides = make_overrides(
        ORDERS,
        "order_id updated_at order_status batch_date",
        ("a", timestamp_at("10:00:00"), "created", may_date(1)),
        ("a", timestamp_at("10:00:05"), "created", may_date(1)),
        ("a", timestamp_at("10:00:06"), None, may_date(1)),
        ("a", timestamp_at("10:00:10.5"), "paid", may_date(1)),
        ("b", timestamp_at("10:00:00"), "created", may_date(1)),
        ("b", timestamp_at("10:00:20"), "shipped", may_date(1)),
        ("b", timestamp_at("10:00:20"), "paid", may_date(2)),
        ("b", timestamp_at("10:01:00"), "PAID", may_date(2)),
    )
    assert collect_sorted(
        compute_status_durations(records(spark, ORDERS, *overrides, *overrides))
    ) == [
        ("created", "paid", 2, 15.25, 15.25, 20.0),
        ("paid", "PAID", 1, 40.0, 40.0, 40.0),
    ]


def test_retry_recovery_uses_earliest_successful_attempt(spark):
    attempts_df = make_entity_df(
        spark,
        TRANSACTIONS,
        "order_id payment_method payment_status",
        ("switched", "pix", "failed"),
        ("switched", None, "refunded"),
        ("switched", "pix", "captured"),
        ("lost", "pix", "failed"),
        ("lost", "wallet", None),
        ("stayed", None, "failed"),
        ("stayed", None, "authorized"),
        ("smooth", "wallet", "captured"),
    )
    assert collect_sorted(compute_retry_outcomes(attempts_df)) == [
        (None, 1, 2, 1, 1, 0, 1.0),
        ("pix", 2, 5, 2, 1, 1, 0.5),
        ("wallet", 1, 1, 0, 0, 0, None),
    ]


def test_double_charge_requires_same_amount_captured_within_one_hour(spark):
    payments_df = make_entity_df(
        spark,
        TRANSACTIONS,
        "transaction_ts amount payment_status",
        (timestamp_at("10:00:00"), "10", "captured"),
        (timestamp_at("10:00:00"), "10", "captured"),
        (timestamp_at("11:00:00"), "10", "captured"),
        (timestamp_at("11:30:00"), "10", "failed"),
        (timestamp_at("11:30:00"), "11", "captured"),
        (timestamp_at("12:00:00.000001"), "10", "captured"),
    )
    double_charges = collect_sorted(
        find_double_charges(payments_df),
        "transaction_id",
        "repeats_transaction_id",
        "seconds_apart",
    )
    assert double_charges == [("01", "00", 0.0), ("02", "01", 3600.0)]
