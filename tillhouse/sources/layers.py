"""Storage locations and partitioning for the tables in each layer."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.frames import union_all
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Table

BRONZE_SCHEMA = (
    "payload string, source_system string, entity string, source_file string, "
    "ingestion_ts timestamp, ingestion_date date, batch_id string"
)

# ``batch_date`` is the record's export date, parsed from the source file path when available.
_BRONZE_TABLE_SCHEMA = f"{BRONZE_SCHEMA}, batch_date date"

# The gold tables and their partition columns.
GOLD_TABLES = {
    "fact_orders": ["order_date"],
    "daily_sales": ["order_date"],
    "customer_lifetime_value": [],
    "payment_metrics": ["order_date"],
    "funnel_metrics": ["event_date"],
}


@dataclass(frozen=True)
class Store:
    """Storage locations for one shop's data. They may be on different file systems.

    ``raw`` receives the daily exports, and ``landing`` receives small uploads with varying headers.
    """

    raw: Location
    landing: Location
    bronze: Location
    silver: Location
    gold: Location
    quarantine: Location
    reports: Location
    bookmarks: Location
    metrics: Location

    @classmethod
    def under(cls, root: Location, **overrides: Location) -> Store:
        """Create a store with each location at ``root/NAME``, unless specified in ``overrides``."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )


def open_bronze_table(
    spark: SparkSession, bronze_dir: Location, entity_name: str
) -> Table:
    return Table(
        spark, f"{bronze_dir}/{entity_name}", ["ingestion_date"], _BRONZE_TABLE_SCHEMA
    )


def read_bronze(spark: SparkSession, bronze_dir: Location) -> DataFrame:
    """Return the union of all entities' bronze tables."""
    return union_all(
        open_bronze_table(spark, bronze_dir, entity.name).read() for entity in ENTITIES
    )


def open_silver_table(
    spark: SparkSession, silver_dir: Location, entity: Entity
) -> Table:
    schema = ", ".join(
        [entity.schema, *(f"{name} date" for name in entity.partition_by)]
    )
    return Table(spark, f"{silver_dir}/{entity.name}", entity.partition_by, schema)


def open_quarantine_table(
    spark: SparkSession, quarantine_dir: Location, entity: Entity
) -> Table:
    schema = f"{entity.schema}, {_BRONZE_TABLE_SCHEMA}, run_no int, rejected_date date, rejection_reason string"
    return Table(
        spark,
        f"{quarantine_dir}/{entity.name}",
        ["rejected_date", "rejection_reason"],
        schema,
    )


def open_gold_table(spark: SparkSession, gold_dir: Location, name: str) -> Table:
    return Table(spark, f"{gold_dir}/{name}", GOLD_TABLES[name])


def open_store_tables(
    spark: SparkSession, store: Store
) -> dict[tuple[str, str], Table]:
    """Open the store's bronze, silver, quarantine and gold tables, keyed by ``(layer, name)``."""
    tables = {}
    for entity in ENTITIES:
        tables["bronze", entity.name] = open_bronze_table(
            spark, store.bronze, entity.name
        )
        tables["silver", entity.name] = open_silver_table(spark, store.silver, entity)
        tables["quarantine", entity.name] = open_quarantine_table(
            spark, store.quarantine, entity
        )
    return tables | {
        ("gold", name): open_gold_table(spark, store.gold, name) for name in GOLD_TABLES
    }
