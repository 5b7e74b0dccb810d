"""The five gold tables. Silver has one row per key, so row counts do not need an expensive ``DISTINCT``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.money import gross_revenue, is_sale, net_revenue, total
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import can_broadcast, join_dimension

# Fact table columns, in the order that reporting tools expect.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_ts",
    "order_date",
    "quantity",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "order_status",
    "city",
    "state",
    "category",
    "product_name",
)


def build_fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    by_date: bool = False,
) -> DataFrame:
    """Enrich every order with amounts, customer location and product details. Unmatched keys yield null attributes."""
    return with_fact_columns(orders, customers, products, by_date=by_date).select(
        *FACT_COLUMNS
    )


def with_fact_columns(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    by_date: bool = False,
) -> DataFrame:
    """Add the derived columns of :func:`build_fact_orders`. The input may omit ``order_id`` and ``order_status``.

    ``by_date`` rebalances the rows for a date-partitioned write. To keep the shuffled rows narrow, the amounts are
    added after the shuffle, as are the product columns if the product table can be broadcast.
    """
    product_cols = ("product_id", "category", "product_name")
    facts = join_dimension(
        orders, customers, "customer_id", "city", "state"
    ).withColumn("order_date", utc_date("order_ts"))
    if not by_date:
        facts = join_dimension(facts, products, *product_cols)
    elif can_broadcast(products.select(*product_cols)):
        facts = join_dimension(
            facts.hint("rebalance", "order_date"), broadcast(products), *product_cols
        )
    else:
        facts = join_dimension(facts, products, *product_cols).hint(
            "rebalance", "order_date"
        )
    return facts.withColumns(
        {"gross_amount": gross_revenue(), "net_amount": net_revenue()}
    )


def compute_daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units and revenue per day, state and category, including cancelled orders."""
    return facts.groupBy("order_date", "state", "category").agg(
        expr("count(*) AS orders"),
        expr("count(DISTINCT customer_id) AS customers"),
        expr("sum(quantity) AS units_sold"),
        total("gross_amount", 34).alias("gross_revenue"),
        total("net_amount", 35).alias("net_revenue"),
    )


def compute_customer_spend(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, net revenue and last order timestamp from orders that count as sales."""
    return (
        orders.filter(is_sale())
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS orders"),
            total(net_revenue(), 35).alias("lifetime_value"),
            expr("max(order_ts) AS last_order_ts"),
        )
    )


def compute_customer_lifetime_value(
    customer_spend: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add customer location to the output of :func:`compute_customer_spend`. Pre-aggregation makes the join one-to-one."""
    enriched_spend = join_dimension(
        customer_spend, customers, "customer_id", "city", "state"
    )
    return enriched_spend.select(
        "customer_id", "city", "state", "orders", "lifetime_value", "last_order_ts"
    )


def compute_payment_metrics(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count and sum payments, including failed ones, per order date (null if unmatched), method and status."""
    payments = join_dimension(
        transactions,
        orders.withColumn("order_date", utc_date("order_ts")),
        "order_id",
        "order_date",
    )
    return payments.groupBy("order_date", "payment_method", "payment_status").agg(
        expr("count(*) AS transactions"), total("amount", 23).alias("amount")
    )


def compute_funnel_metrics(events: DataFrame) -> DataFrame:
    """Count events and distinct sessions per day, funnel step and device."""
    grouped = events.withColumn("event_date", utc_date("event_ts")).groupBy(
        "event_date", "event_type", "device_type"
    )
    return grouped.agg(
        expr("count(*) AS events"), expr("count(DISTINCT session_id) AS sessions")
    )
