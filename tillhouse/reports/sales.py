"""Sales reports by time, region and product.

Time-series windows run over one row per day or month, so their size is bounded by the date range, not data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    expr,
    isnotnull,
    lead,
    least,
    row_number,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.money import is_sale, net_revenue, total
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.baskets import frequent_pairs
from tillhouse.operators.joins import join_dimension


def compute_category_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, units, discounts and net revenue per category and order status."""
    return (
        join_dimension(orders, products, "product_id", "category")
        .groupBy("category", "order_status")
        .agg(
            expr("count(*) AS orders"),
            expr("sum(quantity) AS units_sold"),
            total("discount_amount").alias("discounts"),
            total(net_revenue()).alias("net_revenue"),
        )
    )


def compute_daily_averages(orders: DataFrame) -> DataFrame:
    """Compute the mean net value, quantity and discount of each day's orders, using exact sums and a single division."""
    measures = {
        "avg_net": net_revenue(),
        "avg_quantity": "quantity",
        "avg_discount": "discount_amount",
    }
    return orders.groupBy(utc_date("order_ts").alias("order_date")).agg(
        expr("count(*) AS orders"),
        *(
            (F.sum(measure).cast("double") / count("*")).alias(name)
            for name, measure in measures.items()
        ),
    )


def compute_sales_rollup(facts: DataFrame) -> DataFrame:
    """Roll up sales by month, state and category with subtotals. ``depth`` is the number of grouping columns.

    Orders are pre-aggregated per customer so that the rollup expands those rows instead of individual orders.
    """
    group_cols = ["order_month", "state", "category"]
    customer_totals = (
        facts.withColumn("order_month", utc_month("order_ts"))
        .groupBy(*group_cols, "customer_id")
        .agg(
            expr("count(*) AS orders"),
            expr("sum(quantity) AS units"),
            expr("sum(net_amount) AS net"),
        )
    )
    totals = customer_totals.rollup(*group_cols).agg(
        expr(f"{len(group_cols)} - bit_count(grouping_id()) AS depth"),
        expr("sum(orders) AS orders"),
        expr("count(DISTINCT customer_id) AS customers"),
        expr("sum(units) AS units_sold"),
        total("net").alias("net_revenue"),
    )
    return totals.select(
        "depth", *group_cols, "orders", "customers", "units_sold", "net_revenue"
    )


def rolling_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per category with 7-day and month-to-date revenue and 7-day distinct buyers.

    Distinct counts are not additive across days. Instead, each buyer contributes +1 on an order day and -1 a week
    later or on their next order day, whichever comes first. The 7-day count is the running sum of these deltas.
    """
    daily_purchases = (
        join_dimension(orders, products, "product_id", "category")
        .groupBy("category", "customer_id", utc_date("order_ts").alias("day"))
        .agg(total(net_revenue()).alias("net"))
    )
    next_order_day = lead("day").over(
        Window.partitionBy("category", "customer_id").orderBy("day")
    )
    deltas = (
        daily_purchases.withColumn("leaves", least(next_order_day, date_add("day", 7)))
        .selectExpr(
            "category", "stack(2, day, 1, net, leaves, -1, NULL) AS (day, buyers, net)"
        )
        .groupBy("category", "day")
        .agg(expr("sum(buyers) AS buyers"), expr("sum(net) AS net"))
    )
    category_window = Window.partitionBy("category")
    intervals = deltas.withColumns(
        {
            "customers_7d": F.sum("buyers").over(category_window.orderBy("day")),
            "next_change": lead("day").over(category_window.orderBy("day")),
            "last_order": F.max(when(isnotnull("net"), col("day"))).over(
                category_window
            ),
        }
    )
    daily_series = (
        intervals.filter("day <= last_order")
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(least(next_change - 1, last_order), day))) AS offset",
        )
        .selectExpr(
            "*",
            "day + offset AS order_date",
            "coalesce(if(offset = 0, net, 0), 0) AS net_revenue",
        )
    )
    rolling_7d_window = category_window.orderBy(unix_date("order_date")).rangeBetween(
        -6, 0
    )
    mtd_window = Window.partitionBy("category", trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_series.select(
        "category",
        "order_date",
        "net_revenue",
        F.sum("net_revenue").over(rolling_7d_window).alias("net_revenue_7d"),
        F.sum("net_revenue").over(mtd_window).alias("net_revenue_mtd"),
        "customers_7d",
    )


def top_products(
    orders: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by net revenue per month and state, breaking ties by the smallest product ID.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a state's products.
    """
    sales = join_dimension(
        orders.filter(is_sale()).dropna(subset=["product_id"]),
        customers,
        "customer_id",
        "state",
    )
    totals = sales.groupBy(
        utc_month("order_ts").alias("order_month"), "state", "product_id"
    ).agg(
        expr("sum(quantity) AS units_sold"), total(net_revenue()).alias("net_revenue")
    )
    rank_window = Window.partitionBy("order_month", "state").orderBy(
        desc("net_revenue"), "product_id"
    )
    top_products = totals.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    return join_dimension(top_products, products, "product_id", "product_name").select(
        "order_month",
        "state",
        "place",
        "product_id",
        "product_name",
        "units_sold",
        "net_revenue",
    )


def find_products_bought_together(orders: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets (checkouts) and compute their lift."""
    basket_items = orders.dropna(subset=["product_id"]).selectExpr(
        "struct(customer_id, order_ts) AS basket", "product_id AS item"
    )
    return frequent_pairs(basket_items).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        "double(baskets) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )
