"""Plans for data quality checks, quarantine handling, and audits of the feeds and stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.audits import deliveries, feeds, gold, keys
from tillhouse.entities import ORDERS, TRANSACTIONS, Entity
from tillhouse.jobs.gate import measure
from tillhouse.jobs.quarantine import quarantine, read_quarantine, summarize_quarantine
from tillhouse.jobs.silver import (
    bronze_records,
    load,
    reprocess_quarantine,
    restore_original_columns,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.records import union_entities, get_latest_records
from tillhouse.operators.rules import Rule, tag
from tillhouse.parallel import for_each_entity
from tillhouse.plans.stores import create_store
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import open_silver_table
from tillhouse.sources.tables import Table

# Anomalies that pass the standard rules but that a shop may want to review.
ORDER_WATCH_RULES = (
    Rule("missing_product_id", "product_id IS NULL OR product_id = ''"),
    Rule(
        "unknown_status",
        "order_status NOT IN ('created','paid','shipped','delivered','cancelled')",
    ),
    Rule("discount_above_gross", "discount_amount > quantity * unit_price"),
    Rule("bulk_quantity", "quantity >= 50"),
)

# Fixes for unambiguous formatting errors in payment records, such as "brl", "R$ 9.90" and "12,50".
PAYMENT_REPAIRS = {
    "currency": "upper(currency)",
    "amount": r"regexp_replace(replace(amount, 'R$', ''), r',(\d\d *)\z', '.$1')",
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality gate metrics for the stored and raw layers, without raising on failed checks."""
    dataset = Dataset.open(spark, data_dir)
    layer_readers = {"stored": dataset.stored, "raw": dataset.raw}
    return union_all(
        measure(reader).selectExpr(f"'{layer}' AS layer", "*")
        for layer, reader in layer_readers.items()
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rejected bronze records, and return each with its rejection reason and payload."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)

    def quarantine_entity(entity: Entity) -> None:
        quarantine(
            restore_original_columns(
                get_latest_records(bronze_records(dataset.bronze(), entity), entity)
            ),
            entity,
            store.quarantine,
        )

    for_each_entity(spark, quarantine_entity)
    columns = [
        "entity",
        "record_key",
        "rejection_reason",
        "payload",
        "source_file",
        "batch_id",
    ]
    return read_quarantine(spark, store.quarantine).select(columns).distinct()


def quarantine_summary(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2025, 5, 8)
) -> DataFrame:
    """Quarantine rejected feed records in two runs, then return the combined counts per entity and rule."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    is_first_run = col("batch_date") < second_run_from

    def quarantine_entity(entity: Entity) -> None:
        records = dataset.typed(entity)
        for run_filter in (is_first_run, ~is_first_run):
            quarantine(
                get_latest_records(records.filter(run_filter), entity),
                entity,
                store.quarantine,
            )

    for_each_entity(spark, quarantine_entity)
    return summarize_quarantine(spark, store.quarantine)


def quarantine_release(
    spark: SparkSession, data_dir: str, repairs: Mapping[str, str] = PAYMENT_REPAIRS
) -> DataFrame:
    """Load payments from bronze, reprocess quarantined records with ``repairs``, and return the silver table."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    load(bronze_records(dataset.bronze(), TRANSACTIONS), TRANSACTIONS, store)
    reprocess_start = datetime.now(UTC)
    reprocess_quarantine(spark, store, TRANSACTIONS, repairs)
    payments = open_silver_table(spark, store.silver, TRANSACTIONS).read()
    return payments.select(
        *TRANSACTIONS.fields, (col("processed_ts") >= reprocess_start).alias("released")
    )


def quality_report_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of accepted and rejected records per entity and daily batch."""
    dataset = Dataset.open(spark, data_dir)
    report = union_entities(
        lambda entity: feeds.batch_quality(dataset.typed(entity), entity)
    )
    table = Table(spark, f"{create_store(dataset).reports}/batches", ["report_date"])
    table.append(report.withColumn("report_date", lit(datetime.now(UTC).date())))
    return table.read().drop("report_date")


def custom_rule_check(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = ORDER_WATCH_RULES
) -> DataFrame:
    """Validate the stored orders against user-defined rules and list each order's violations."""
    return tag(Dataset.open(spark, data_dir).stored(ORDERS), rules).select(
        "order_id", "accepted", "failed_rules"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's duplicate keys, classified as exact duplicates, versions or conflicts."""
    dataset = Dataset.open(spark, data_dir)
    return union_entities(
        lambda entity: keys.repeated_keys(dataset.typed(entity), entity)
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late order records that daily bookmarked runs would skip, and how many of them contain new data."""
    dataset = Dataset.open(spark, data_dir)
    return deliveries.late_rows(dataset.typed(ORDERS), dataset.stored(ORDERS), ORDERS)


def hidden_good_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid version of each order whose latest version is rejected."""
    return feeds.superseded_valid_versions(
        Dataset.open(spark, data_dir).typed(ORDERS), ORDERS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of each feed for blank, unparseable, whitespace-padded and distinct values."""
    dataset = Dataset.open(spark, data_dir)
    return union_entities(
        lambda entity: feeds.profile_columns(dataset.raw(entity), entity)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the stored tables that have no match in the referenced table."""
    return keys.orphans(Dataset.open(spark, data_dir).all_stored())


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of states, categories, statuses and other labels that split gold groups."""
    return gold.label_variants(Dataset.open(spark, data_dir).all_stored())


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored orders, payments and events per business date."""
    return deliveries.rows_per_day(Dataset.open(spark, data_dir).all_stored())


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's lag in days between a record's change and its arrival."""
    dataset = Dataset.open(spark, data_dir)
    return deliveries.arrival_lag(union_entities(dataset.typed))


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily batch with the previous week, flagging missing, low-volume and high-volume batches."""
    dataset = Dataset.open(spark, data_dir)
    return deliveries.volume_alerts(union_entities(dataset.raw))
