"""Plans for business reports on the stored tables and the feeds' version history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tillhouse.entities import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, TRANSACTIONS
from tillhouse.operators.merge import merge
from tillhouse.operators.records import get_accepted_records
from tillhouse.plans.gold import stored_facts
from tillhouse.plans.stores import create_store
from tillhouse.reports import browsing, customers, estimates, history, payments, sales
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import open_silver_table
from tillhouse.sources.tables import Table


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Aggregate sales by category and status over a date range, reading only the matching order partitions."""
    dataset = Dataset.open(spark, data_dir)
    orders_table = open_silver_table(
        spark, create_store(dataset, ORDERS).silver, ORDERS
    )
    partition_dates = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    return sales.compute_category_sales(
        orders_table.read(partition_dates), dataset.stored(PRODUCTS)
    )


def avg_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value, quantity and discount per day."""
    return sales.compute_daily_averages(Dataset.open(spark, data_dir).stored(ORDERS))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, state and category, with subtotals and exact distinct buyer counts at each level."""
    return sales.compute_sales_rollup(stored_facts(Dataset.open(spark, data_dir)))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category with rolling seven-day and month-to-date metrics."""
    dataset = Dataset.open(spark, data_dir)
    return sales.rolling_sales(dataset.stored(ORDERS), dataset.stored(PRODUCTS))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month and state."""
    dataset = Dataset.open(spark, data_dir)
    return sales.top_products(
        dataset.stored(ORDERS), dataset.stored(CUSTOMERS), dataset.stored(PRODUCTS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are repeatedly bought in the same checkout, with their lift."""
    return sales.find_products_bought_together(
        Dataset.open(spark, data_dir).stored(ORDERS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of first-time buyers."""
    return customers.compute_cohort_retention(
        Dataset.open(spark, data_dir).stored(ORDERS)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Dataset.open(spark, data_dir).stored(ORDERS))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized row per customer from orders, payments, products and browsing events."""
    return customers.customer_overview(**Dataset.open(spark, data_dir).all_stored())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked by shared emails or sessions."""
    dataset = Dataset.open(spark, data_dir)
    return customers.resolve_identity_groups(
        dataset.stored(CUSTOMERS), dataset.stored(EVENTS)
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its captured payments, and include payments with no matching order."""
    dataset = Dataset.open(spark, data_dir)
    return payments.reconcile_payments(
        dataset.stored(ORDERS), dataset.stored(TRANSACTIONS)
    )


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per payment method, how often the first attempt fails and how often a retry succeeds."""
    return payments.compute_retry_outcomes(
        Dataset.open(spark, data_dir).stored(TRANSACTIONS)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate captured payments for the same order and amount within one hour."""
    return payments.find_double_charges(
        Dataset.open(spark, data_dir).stored(TRANSACTIONS)
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that complete the funnel steps in order, per day and device."""
    return browsing.ordered_funnel(Dataset.open(spark, data_dir).stored(EVENTS))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in abandoned carts and whether the customer ordered them within three days."""
    dataset = Dataset.open(spark, data_dir)
    return browsing.abandoned_carts(
        dataset.stored(EVENTS), dataset.stored(PRODUCTS), dataset.stored(ORDERS)
    )


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events into visits using a 30-minute inactivity timeout."""
    return browsing.customer_visits(Dataset.open(spark, data_dir).stored(EVENTS))


def order_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the customer's last view of the product in the preceding week."""
    dataset = Dataset.open(spark, data_dir)
    return browsing.view_attribution(dataset.stored(ORDERS), dataset.stored(EVENTS))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's views and add-to-cart events with its sales."""
    dataset = Dataset.open(spark, data_dir)
    return browsing.product_conversion(
        dataset.stored(PRODUCTS), dataset.stored(EVENTS), dataset.stored(ORDERS)
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the graph of browsing paths."""
    return browsing.browse_rank(Dataset.open(spark, data_dir).stored(EVENTS))


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that upserting the order feed would make to the stored orders."""
    dataset = Dataset.open(spark, data_dir)
    return history.compute_order_changes(
        dataset.stored(ORDERS), get_accepted_records(dataset.typed(ORDERS), ORDERS)
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 dimension of each customer's city and state."""
    dataset = Dataset.open(spark, data_dir)
    table = Table(spark, f"{create_store(dataset).gold}/customer_address_history")
    table.overwrite(
        history.build_address_history(
            dataset.stored(CUSTOMERS), dataset.typed(CUSTOMERS)
        ),
        arrange=False,
    )
    return table.read()


def relocated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical sales that gold attributes to a different state once the customer feed is loaded."""
    dataset = Dataset.open(spark, data_dir)
    merged_customers = merge(
        dataset.stored(CUSTOMERS),
        get_accepted_records(dataset.typed(CUSTOMERS), CUSTOMERS),
        CUSTOMERS.keys,
    )
    return history.compute_relocated_sales(
        dataset.stored(ORDERS),
        customer_address_history(spark, data_dir),
        merged_customers,
    )


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming order's price with the catalog price as of the order time."""
    dataset = Dataset.open(spark, data_dir)
    return history.join_prices_as_of(
        dataset.typed(ORDERS), dataset.stored(PRODUCTS), dataset.typed(PRODUCTS)
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between order status transitions."""
    return history.compute_status_durations(Dataset.open(spark, data_dir).typed(ORDERS))


def approx_funnel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and customers per day, funnel step and device."""
    return estimates.estimate_funnel_metrics(
        Dataset.open(spark, data_dir).stored(EVENTS)
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers per state from stored daily sketches."""
    dataset = Dataset.open(spark, data_dir)
    sketches = estimates.build_daily_buyer_sketches(
        dataset.stored(ORDERS), dataset.stored(CUSTOMERS)
    )
    table = Table(
        spark, f"{create_store(dataset).gold}/buyer_sketches", ["order_month"]
    )
    table.overwrite(sketches.withColumn("order_month", trunc("order_date", "month")))
    return estimates.estimate_active_buyers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and category."""
    dataset = Dataset.open(spark, data_dir)
    return estimates.estimate_order_value_quantiles(
        dataset.stored(ORDERS), dataset.stored(PRODUCTS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer, product and session IDs (hot keys) in the event feed."""
    events = Dataset.open(spark, data_dir).typed(EVENTS)
    return estimates.find_frequent_values(
        events, ["customer_id", "product_id", "session_id"]
    )
