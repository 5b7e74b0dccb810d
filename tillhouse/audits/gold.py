"""Gold layer audits: reconciliation against silver and detection of inconsistent grouping labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, translate

from tillhouse.functions.money import is_sale, net_revenue, total
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_aggregate

# String columns that gold tables use as grouping keys or labels.
LABEL_COLUMNS = {
    "customers": ["city", "state"],
    "products": ["category"],
    "orders": ["order_status"],
    "transactions": ["payment_method", "payment_status"],
    "events": ["event_type", "device_type"],
}


def control_totals(
    silver_tables: Mapping[str, DataFrame], gold_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile each gold table's record count and total amount against silver.

    A table that is not ``balanced`` is stale, or a join has dropped or duplicated rows. The totals are plain sums,
    so the check scans only a few columns and does not shuffle input rows.
    """
    one, zero = lit(1), lit(0)
    orders_df = silver_tables["orders"]
    silver_measures = {
        "fact_orders": (orders_df, one, net_revenue()),
        "daily_sales": (orders_df, one, net_revenue()),
        "customer_lifetime_value": (orders_df.filter(is_sale()), one, net_revenue()),
        "payment_metrics": (silver_tables["transactions"], one, "amount"),
        "funnel_metrics": (silver_tables["events"], one, zero),
    }
    gold_measures = {
        "fact_orders": (one, "net_amount"),
        "daily_sales": ("orders", "net_revenue"),
        "customer_lifetime_value": ("orders", "lifetime_value"),
        "payment_metrics": ("transactions", "amount"),
        "funnel_metrics": ("events", zero),
    }

    def compute_totals(
        name: str,
        layer: str,
        df: DataFrame,
        count_col: Column | str,
        amount_col: Column | str,
    ) -> DataFrame:
        agg_exprs = [
            F.sum(count_col).alias(f"{layer}_records"),
            total(amount_col).alias(f"{layer}_amount"),
        ]
        return df.select(lit(name).alias("table_name"), *agg_exprs)

    totals_df = union_all(
        [
            compute_totals(name, "silver", *silver_measures[name])
            for name in silver_measures
        ]
        + [
            compute_totals(name, "gold", gold_tables[name], *gold_measures[name])
            for name in gold_measures
        ]
    )
    return (
        totals_df.groupBy("table_name")
        .agg(*(F.max(name).alias(name) for name in totals_df.columns[1:]))
        .fillna(0)
        .selectExpr(
            "*",
            "silver_records = gold_records AND silver_amount = gold_amount AS balanced",
        )
    )


def label_variants(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ only in case or whitespace from their most frequent variant, ``usual_value``.

    Gold compares strings exactly, so ``CANCELLED`` counts as a sale and ``sp`` is a separate state. Frequency
    ties are broken by choosing the lexicographically smallest variant.
    """
    unpivoted_df = union_all(
        silver_tables[entity]
        .unpivot([], columns, "field_name", "value")
        .withColumn("entity", lit(entity))
        for entity, columns in LABEL_COLUMNS.items()
    )
    variant_counts_df = (
        unpivoted_df.dropna()
        .groupBy("entity", "field_name", "value")
        .agg(expr("count(*) AS row_count"))
        .withColumn("folded", lower(translate("value", " \t\r\n\u00a0", "")))
    )
    label_keys = ["entity", "field_name", "folded"]
    most_frequent_df = variant_counts_df.groupBy(*label_keys).agg(
        expr("min_by(value, struct(-row_count, value)) AS usual_value"),
        expr("max(row_count) AS usual_row_count"),
    )
    return (
        join_aggregate(variant_counts_df, most_frequent_df, label_keys)
        .filter("value <> usual_value")
        .drop("folded")
    )


def count_rows_in_folders(
    spark: SparkSession, table_paths: Mapping[str, str]
) -> DataFrame:
    """Count the rows a plain Parquet reader sees in each table directory, per ``table_name`` and ``partition_date``.

    Files are listed recursively and the date is parsed from the partition path. No data columns are read.
    """
    partition_date_expr = r"try_cast(regexp_extract(_metadata.file_path, r'_date=([^/]+)/[^/]+\z', 1) AS date) AS partition_date"
    reader = spark.read.schema("unread int").option("recursiveFileLookup", "true")
    df = union_all(
        reader.parquet(path).selectExpr(f"'{name}' AS table_name", partition_date_expr)
        for name, path in table_paths.items()
    )
    return (
        df.groupBy("table_name", "partition_date")
        .count()
        .withColumnRenamed("count", "row_count")
    )
