"""Customer reports: cohort retention, RFM scores, customer overview and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, translate

from tillhouse.functions.money import is_sale, net_revenue, total
from tillhouse.functions.times import utc_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_aggregate, join_dimension
from tillhouse.operators.ranks import rank_distinct_values
from tillhouse.reports.gold import compute_customer_spend
from tillhouse.sources.scratch import materialize


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and net revenue for each first-purchase-month cohort."""
    customer_months = (
        orders.filter(is_sale())
        .groupBy("customer_id", utc_month("order_ts").alias("month"))
        .agg(F.sum(net_revenue()).alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    activity = customer_months.groupBy(
        "cohort_month", expr("int(months_between(month, cohort_month)) AS months_since")
    ).agg(expr("count(*) AS active_customers"), total("net").alias("net_revenue"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "net_revenue",
    )


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to ``num_buckets`` using exact quantiles.

    Equal values get the same score. To avoid a global sort of buyers, the few bucket thresholds are
    collected to the driver and each buyer is compared against them.
    """
    buyers = materialize(
        compute_customer_spend(orders).select(
            "customer_id", "last_order_ts", "orders", "lifetime_value"
        )
    )
    measures = {
        "recency_score": "CAST(unix_micros(last_order_ts) AS decimal(38,2))",
        "frequency_score": "CAST(orders AS decimal(38,2))",
        "value_score": "CAST(lifetime_value AS decimal(38,2))",
    }
    measure_values = buyers.selectExpr(
        *(f"{measure} AS {name}" for name, measure in measures.items())
    ).unpivot([], list(measures), "name", "value")
    thresholds = (
        rank_distinct_values(measure_values, ["name"], "value")
        .filter(
            f"{num_buckets} * (below + equal) DIV total > {num_buckets} * below DIV total"
        )
        .selectExpr(
            "name",
            "value",
            f"int(1 + {num_buckets} * (below + equal) DIV total) AS score_above",
        )
        .collect()
    )

    def build_score_column(name: str) -> Column:
        score_exprs = [
            f"if({measures[name]} > {value:f}BD, {score}, 1)"
            for metric, value, score in thresholds
            if metric == name
        ]
        return expr(f"array_max(array({', '.join(['1', *score_exprs])}))")

    return buyers.withColumns({name: build_score_column(name) for name in measures})


def _most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return expr(
        f"min_by({value_col}, struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def customer_overview(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Build one wide row per customer. Each source is aggregated per customer first to avoid join fan-out."""
    order_metrics = (
        join_dimension(orders.filter(is_sale()), products, "product_id", "category")
        .groupBy("customer_id", "category")
        .agg(expr("count(*) AS sold"), F.sum(net_revenue()).alias("net"))
        .groupBy("customer_id")
        .agg(
            expr("sum(sold) AS orders"),
            total("net", 35).alias("lifetime_value"),
            _most_frequent_value("category", "sold").alias("top_category"),
        )
    )
    payment_metrics = (
        transactions.filter("payment_status IN ('captured', 'failed')")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            total(expr("if(payment_status = 'captured', amount, 0)")).alias(
                "captured_amount"
            ),
            expr("count_if(payment_status = 'failed') AS failed_payments"),
        )
    )
    session_metrics = events.groupBy("customer_id").agg(
        expr("count(DISTINCT session_id) AS sessions")
    )
    device_metrics = (
        events.groupBy("customer_id", "device_type")
        .agg(expr("count(*) AS events"), expr("max(event_ts) AS last_event_ts"))
        .groupBy("customer_id")
        .agg(
            expr("max(last_event_ts) AS last_event_ts"),
            _most_frequent_value("device_type", "events").alias("main_device"),
        )
    )
    overview = customers.select("customer_id", "state")
    for metrics in (order_metrics, payment_metrics, session_metrics, device_metrics):
        overview = overview.join(metrics, "customer_id", "left")
    return overview.fillna(0)


def resolve_identity_groups(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by a shared email (ignoring ASCII case) or session.

    Accounts that share an identifier are linked to the smallest ``customer_id`` among them rather than
    pairwise, so a placeholder email on a million accounts produces only a million edges.
    """
    emails = customers.select(
        "customer_id",
        translate("email", ascii_uppercase, ascii_lowercase).alias("email"),
    )
    sessions = (
        events.select("customer_id", "session_id")
        .distinct()
        .join(customers, "customer_id", "left_semi")
    )
    identifiers = union_all([emails.dropna(), sessions.dropna()])
    shared_identifiers = (
        identifiers.groupBy("email", "session_id")
        .agg(expr("min(customer_id) AS b"), expr("count(*) AS accounts"))
        .filter("accounts > 1")
    )
    edges = join_aggregate(
        identifiers, shared_identifiers, ["email", "session_id"]
    ).selectExpr("customer_id AS a", "b")
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    customer_groups = join_dimension(
        customers, components, "customer_id", "group_id"
    ).selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    return join_aggregate(customer_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
