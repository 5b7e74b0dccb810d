"""Plans that train models on the stored tables up to a cutoff date and backtest them on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ORDERS, PRODUCTS, TRANSACTIONS
from tillhouse.models.forecast import forecast_daily_orders
from tillhouse.models.payment_failure import predict_failures
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.sources.dataset import Dataset


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, order count and lifetime value."""
    return segment_customers(Dataset.open(spark, data_dir).stored(ORDERS))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the 30 days starting at ``cut_off``."""
    return predict_repeat_purchases(
        Dataset.open(spark, data_dir).stored(ORDERS), cut_off
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict the failure probability of each payment attempt on or after ``cut_off``."""
    return predict_failures(Dataset.open(spark, data_dir).stored(TRANSACTIONS), cut_off)


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 17)
) -> DataFrame:
    """Forecast two weeks of daily orders per category and return them alongside the actuals."""
    dataset = Dataset.open(spark, data_dir)
    return forecast_daily_orders(
        dataset.stored(ORDERS), dataset.stored(PRODUCTS), first_day
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 1)
) -> DataFrame:
    """Recommend ten products per existing buyer, excluding products they bought before ``cut_off``."""
    dataset = Dataset.open(spark, data_dir)
    return recommend(dataset.stored(ORDERS), dataset.stored(PRODUCTS), cut_off)
