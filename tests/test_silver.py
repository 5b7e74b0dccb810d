"""Tests for the silver job: bootstrapping and incremental loads with late or invalid records."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tests.support import records, collect_sorted, stored, parse_utc
from tillhouse.entities import ORDERS, PRODUCTS
from tillhouse.jobs.silver import load, bootstrap_silver
from tillhouse.sources.bookmarks import Bookmark
from tillhouse.sources.layers import open_silver_table


@pytest.fixture
def silver(spark, store):
    return lambda entity, *columns: collect_sorted(
        open_silver_table(spark, store.silver, entity).read(), *columns
    )


def make_order(order_id, day, **overrides):
    return {
        "order_id": order_id,
        "updated_at": day and f"2025-05-{day:02d}",
    } | overrides


@pytest.mark.parametrize("skip_late", [True, False])
def test_late_records_are_counted_or_merged(spark, store, silver, skip_late):
    bootstrap_silver(stored(spark, ORDERS, make_order("stored", 5)), ORDERS, store)
    incoming = [
        make_order("late", 4),
        make_order("equal", 5),
        make_order("undated", None),
        make_order("stored", 4, quantity="9"),
    ]
    report = load(records(spark, ORDERS, *incoming), ORDERS, store, skip_late=skip_late)
    assert (report.late_rows, report.rejected_rows) == (2 * skip_late, 1)
    expected_ids = ["equal", "stored"] if skip_late else ["equal", "late", "stored"]
    assert silver(ORDERS, "order_id", "quantity") == [
        (order_id, 1) for order_id in expected_ids
    ]


def test_rejected_version_does_not_overwrite_existing_row(spark, store, silver):
    bootstrap_silver(stored(spark, PRODUCTS, {}), PRODUCTS, store)
    incoming = [
        {"unit_price": "0", "updated_at": "2025-06-01"},
        {"product_id": "p2", "updated_at": None},
    ]
    load(records(spark, PRODUCTS, *incoming), PRODUCTS, store)
    assert silver(PRODUCTS, "product_id", "unit_price") == [
        ("p1", Decimal(10)),
        ("p2", Decimal(10)),
    ]
    assert Bookmark(spark, store.bookmarks, "products").updated_at == parse_utc(
        "2025-05-01"
    )


@pytest.mark.parametrize(("day", "shuffled"), [("id DIV 100", 0), ("id % 8", 800)])
def test_bootstrap_shuffles_only_when_input_is_not_clustered_by_date(
    spark, store, shuffles_of, day, shuffled
):
    timestamp_exprs = [
        f"timestamp_seconds(86400 * ({day})) AS {name}"
        for name in ("order_ts", "updated_at")
    ]
    input_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "string(id) AS order_id", *timestamp_exprs
    )
    assert (
        sum(
            row_count
            for row_count, _ in shuffles_of(
                lambda: bootstrap_silver(input_df, ORDERS, store)
            )
        )
        == shuffled
    )
    silver_df = open_silver_table(spark, store.silver, ORDERS).read()
    assert (
        collect_sorted(silver_df, *input_df.columns),
        len(silver_df.inputFiles()),
    ) == (collect_sorted(input_df), 8)
