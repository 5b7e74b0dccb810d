"""Tests for data quality rules, key checks and the quality gate."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import records, collect_sorted, stored
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS
from tillhouse.jobs.quarantine import quarantine, summarize_quarantine
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.rules import Rule, split, tag

# Per entity and rule, overrides that make a valid record violate only that rule. Cases under "" pass every rule.
VIOLATION_CASES = {
    "customers": {
        "": [{}, {"city": None}, {"email": "no at sign"}],
        "missing_customer_id": [{"customer_id": " "}],
        "missing_email": [{"email": None}],
        "invalid_customer_timestamp": [{"created_at": "soon"}, {"updated_at": None}],
    },
    "products": {
        "": [{}, {"updated_at": None}, {"is_active": "maybe"}],
        "missing_product_id": [{"product_id": ""}],
        "invalid_unit_price": [
            {"unit_price": "0.004"},
            {"unit_price": "-1"},
            {"unit_price": None},
        ],
    },
    "orders": {
        "": [{}, {"product_id": None}, {"discount_amount": "99"}],
        "missing_order_id": [{"order_id": None}],
        "missing_customer_id": [{"customer_id": ""}],
        "invalid_quantity": [{"quantity": "0"}, {"quantity": "2.0"}],
        "invalid_order_ts": [{"order_ts": None}, {"updated_at": "2025-04-31"}],
        "invalid_order_amount": [
            {"unit_price": "0"},
            {"unit_price": None},
            {"discount_amount": "-0.01"},
            {"discount_amount": None},
        ],
    },
    "transactions": {
        "": [{}, {"currency": " BRL "}, {"payment_status": None}],
        "missing_transaction_id": [{"transaction_id": None}],
        "missing_order_id": [{"order_id": None}],
        "invalid_transaction_ts": [{"transaction_ts": None}, {"updated_at": None}],
        "invalid_transaction_amount": [{"amount": "0"}, {"amount": "12,50"}],
        "invalid_currency": [{"currency": "brl"}, {"currency": None}],
    },
    "events": {
        "": [{}, {"customer_id": None, "product_id": None, "event_type": None}],
        "missing_event_id": [{"event_id": None}],
        "missing_session_id": [{"session_id": " "}],
        "invalid_event_ts": [{"event_ts": "never"}, {"updated_at": None}],
    },
}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_each_rule_flags_only_its_own_violations(spark, entity):
    overrides_by_rule = VIOLATION_CASES[entity.name]
    assert set(overrides_by_rule) == {"", *(rule.name for rule in entity.rules)}
    cases = [
        (rule, override)
        for rule, overrides in overrides_by_rule.items()
        for override in overrides
    ]
    tagged_df = tag(
        records(spark, entity, *(override for _, override in cases)), entity.rules
    )
    assert [
        tuple(row) for row in tagged_df.select("failed_rules", "accepted").collect()
    ] == [(rule, not rule) for rule, _ in cases]


def test_split_emits_one_rejected_row_per_failed_rule(spark):
    df = records(
        spark, ORDERS, {}, {"order_id": "o2", "customer_id": None, "quantity": "-1"}
    )
    valid_df, rejected_df = split(df, ORDERS.rules)
    assert collect_sorted(valid_df, "order_id") == [("o1",)]
    assert collect_sorted(rejected_df, "order_id", "rejection_reason") == [
        ("o2", "invalid_quantity"),
        ("o2", "missing_customer_id"),
    ]


def test_rules_apply_to_unnormalized_rows(spark):
    schema = (
        "order_id string, customer_id string, order_ts string, quantity int, unit_price double, "
        "discount_amount double, updated_at string"
    )
    df = literal_frame(
        spark, [("o1", "", "2025-05-01", 1, 2.5, 0.0, "2025-05-01")], schema
    )
    assert collect_sorted(tag(df, ORDERS.rules), "failed_rules") == [
        ("missing_customer_id",)
    ]


def test_empty_rule_list_accepts_all_rows(spark):
    df = records(spark, ORDERS, {"order_id": None})
    valid_df, rejected_df = split(df, [])
    assert (valid_df.count(), rejected_df.count(), rejected_df.columns[-1]) == (
        1,
        0,
        "rejection_reason",
    )
    assert collect_sorted(tag(df, []), "accepted", "failed_rules") == [(True, "")]


def test_custom_rules_preserve_order_and_treat_null_as_failure(spark):
    rules = [
        Rule("it's odd", "order_status NOT IN ('paid') -- a remark"),
        Rule("bulk", "quantity > 5 OR false"),
    ]
    df = records(spark, ORDERS, {"order_status": None, "quantity": "6"})
    assert collect_sorted(tag(df, rules), "failed_rules") == [("it's odd,bulk",)]


def test_quarantine_is_partitioned_and_not_written_without_rejections(spark, store):
    quarantine(records(spark, CUSTOMERS, {}), CUSTOMERS, store.quarantine)
    for _ in range(2):
        quarantine(
            records(spark, ORDERS, {"quantity": "0"}, {"order_id": None}),
            ORDERS,
            store.quarantine,
        )
    assert {path.name for path in Path(store.quarantine).iterdir()} == {
        "orders",
        "_versions",
    }
    assert [path.name for path in Path(store.quarantine, "_versions").iterdir()] == [
        "orders"
    ]
    assert list(
        Path(store.quarantine).glob(
            "orders/rejected_date=*/rejection_reason=invalid_quantity/*.parquet"
        )
    )
    summary_df = summarize_quarantine(spark, store.quarantine)
    assert summary_df.count() == 18
    assert collect_sorted(summary_df.filter("quarantined_rows > 0")) == [
        ("orders", "invalid_quantity", 2, 1, 4),
        ("orders", "missing_order_id", 2, 0, 4),
    ]
