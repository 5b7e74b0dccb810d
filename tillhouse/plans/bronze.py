"""Plans for ingesting and auditing the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import bronze as audits
from tillhouse.audits.feeds import check_headers
from tillhouse.entities import ORDERS
from tillhouse.jobs.ingest import ingest, ingest_uploads
from tillhouse.operators.records import unpack, with_partition_date, normalize_lineage
from tillhouse.plans.stores import export_feeds, create_store
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import read_bronze


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five feeds as CSV batches, ingest them, and return the bronze table with one payload per record."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    export_feeds(dataset, store)
    ingest(spark, store.raw, store.bronze)
    return read_bronze(spark, store.bronze).select(
        "entity", "batch_date", "source_system", "payload"
    )


def csv_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files using each file's own header, and return their bronze payloads."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    ingest_uploads(dataset.uploads(), store.bronze, "store_uploads")
    return read_bronze(spark, store.bronze).select("entity", "source_file", "payload")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each uploaded file's header with the declared schema."""
    return check_headers(Dataset.open(spark, data_dir).uploads())


def bronze_parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all order payloads into typed columns with lineage, keeping malformed records."""
    orders = normalize_lineage(
        with_partition_date(
            unpack(Dataset.open(spark, data_dir).bronze(), ORDERS), ORDERS
        )
    )
    return orders.select(
        *ORDERS.fields,
        "order_date",
        "malformed",
        "source_system",
        "source_file",
        "ingestion_ts",
        "batch_id",
    )


def bronze_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each ingestion run loaded into bronze and how much of it had already been ingested."""
    return audits.lineage_audit(Dataset.open(spark, data_dir).bronze())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in source payloads, and when each first appeared."""
    return audits.schema_drift(Dataset.open(spark, data_dir).bronze())
