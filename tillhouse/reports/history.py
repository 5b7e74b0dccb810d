"""Reports on record version history, which silver discards when it deduplicates to the latest version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.functions.money import net_revenue, total
from tillhouse.functions.times import utc_midnight, utc_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import as_of_join, join_aggregate
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.ordered import SkewAwareGrouping
from tillhouse.operators.ranks import rank_distinct_values
from tillhouse.operators.records import (
    get_accepted_records,
    get_latest_records,
    filter_valid_records,
)


def compute_order_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates that upserting ``incoming`` into ``stored`` would produce.

    ``incoming`` must have one row per order. Updates that change only ``updated_at`` are ignored.
    """
    old, new = (
        orders.select("order_id", struct("*", net_revenue().alias("net")).alias(name))
        for name, orders in (("old", stored), ("new", incoming))
    )
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in ORDERS.attributes
    )
    return (
        new.join(old, "order_id", "left")
        .filter("old IS NULL OR new.updated_at >= old.updated_at")
        .selectExpr(
            "order_id",
            "if(old IS NULL, 'insert', 'update') AS change_type",
            f"if(old IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS changed_fields",
            "old.order_status AS old_status",
            "new.order_status AS new_status",
            "CAST(new.net - coalesce(old.net, 0) AS decimal(38,2)) AS net_change",
            "new.updated_at",
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )


def build_address_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension with one row per period of unchanged city and state.

    Uses the stored rows and all valid typed ``records``, including late-arriving ones.
    """
    versions = union_all([stored, filter_valid_records(records, CUSTOMERS)])
    by_customer = SkewAwareGrouping.of(union_all([stored, records]), "customer_id")
    addresses = get_latest_records(
        versions, CUSTOMERS, within=["updated_at"]
    ).selectExpr(
        "customer_id", "struct(city, state) AS address", "updated_at AS valid_from"
    )
    address_changes = by_customer.look_back(
        addresses, ["valid_from"], last={"former": col("address")}
    ).filter("address IS DISTINCT FROM former")
    numbered_changes = by_customer.look_back(
        address_changes.drop("former"), ["valid_from"], sums={"earlier_moves": lit(1)}
    )
    periods = by_customer.look_back(
        numbered_changes, [desc("valid_from")], last={"valid_to": col("valid_from")}
    )
    return periods.selectExpr(
        "customer_id",
        "int(earlier_moves + 1) AS version_no",
        "address.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def compute_relocated_sales(
    orders: DataFrame, addresses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly sales where the customer's state at order time differs from their current state.

    ``addresses`` is the output of :func:`build_address_history`. Gold attributes every order to the customer's
    current state, so this shows the historical sales that relocations reattribute from one state to another.
    Orders placed before a customer's first known address are attributed to that address.
    """
    past_states = addresses.select("customer_id", "state").distinct()
    state_pairs = join_aggregate(
        past_states,
        customers.selectExpr("customer_id", "state AS state_now"),
        ["customer_id"],
    )
    relocated = (
        state_pairs.filter("state IS DISTINCT FROM state_now").drop("state").distinct()
    )
    relocated_orders = join_aggregate(
        orders.select("customer_id", "order_ts", net_revenue().alias("net")),
        relocated,
        ["customer_id"],
    )
    effective_from = (
        when(col("version_no") > 1, col("valid_from"))
        .otherwise(utc_midnight(date.min))
        .alias("since")
    )
    periods = join_aggregate(addresses, relocated, ["customer_id"], "left_semi").select(
        "customer_id", "state", effective_from
    )
    return (
        as_of_join(
            relocated_orders,
            periods,
            SkewAwareGrouping.of(union_all([orders, addresses]), "customer_id"),
            "order_ts",
            ["since"],
        )
        .filter("match.state IS DISTINCT FROM state_now")
        .groupBy(
            utc_month("order_ts").alias("order_month"),
            expr("match.state AS state_then"),
            "state_now",
        )
        .agg(expr("count(*) AS orders"), total("net").alias("net_revenue"))
    )


def join_prices_as_of(
    order_records: DataFrame, stored_products: DataFrame, product_records: DataFrame
) -> DataFrame:
    """Join each accepted order to the list price in effect at order time and compute the price difference."""
    versions = union_all(
        [stored_products, filter_valid_records(product_records, PRODUCTS)]
    ).dropna(subset=["updated_at"])
    prices = get_latest_per_key(
        versions.select("product_id", "updated_at", "batch_date", "unit_price"),
        ["product_id", "updated_at"],
        ["batch_date", "unit_price"],
    )
    orders = get_accepted_records(order_records, ORDERS).select(
        "order_id", "product_id", "order_ts", "unit_price"
    )
    by_product = SkewAwareGrouping.of(
        union_all([order_records, product_records]), "product_id"
    )
    return as_of_join(
        orders, prices, by_product, "order_ts", ["updated_at"]
    ).selectExpr(
        *orders.columns,
        "match.unit_price AS list_price",
        "match.updated_at AS listed_at",
        "unit_price - match.unit_price AS price_gap",
    )


def compute_status_durations(records: DataFrame) -> DataFrame:
    """Compute the count and the mean, exact median and maximum duration in seconds of each order status transition."""
    by_order = SkewAwareGrouping.of(records, "order_id")
    statuses = get_latest_per_key(
        filter_valid_records(records, ORDERS)
        .select("order_id", "updated_at", "batch_date", "order_status")
        .dropna(),
        ["order_id", "updated_at"],
        ["batch_date", "order_status"],
    ).selectExpr(
        "order_id", "unix_micros(updated_at) AS entered", "order_status AS to_status"
    )
    status_changes = by_order.look_back(
        statuses, ["entered"], last={"from_status": col("to_status")}
    ).filter("to_status IS DISTINCT FROM from_status")
    transitions = (
        by_order.look_back(status_changes, ["entered"], last={"since": col("entered")})
        .filter("since IS NOT NULL")
        .selectExpr("from_status", "to_status", "entered - since AS micros")
    )
    # A value contributes to the median if its zero-based rank range covers a middle position (two for an even count).
    median_filter = "below <= total DIV 2 AND below + equal > (total - 1) DIV 2"
    return (
        rank_distinct_values(transitions, ["from_status", "to_status"], "micros")
        .groupBy("from_status", "to_status")
        .agg(
            expr("sum(equal) AS transitions"),
            expr(
                "double(sum(CAST(micros AS decimal(19,0)) * equal)) / sum(equal) / 1e6 AS avg_seconds"
            ),
            expr(f"avg(micros) FILTER (WHERE {median_filter}) / 1e6 AS median_seconds"),
            expr("max(micros) / 1e6 AS max_seconds"),
        )
    )
