"""Helpers that create a store for a plan and populate it from a dataset's tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col

from tillhouse.entities import Entity
from tillhouse.jobs.silver import bootstrap_silver
from tillhouse.parallel import for_each_entity, run_in_parallel
from tillhouse.sources.csv_batches import write_batches
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import Store, open_bronze_table
from tillhouse.sources.scratch import create_workspace


def create_store(dataset: Dataset, *entities: Entity) -> Store:
    """Create a store in a new workspace, bootstrapping the silver table and bookmark for each of ``entities``."""
    store = Store.under(create_workspace(dataset.spark, "store"))
    if entities:
        run_in_parallel(
            dataset.spark,
            *(
                partial(bootstrap_silver, dataset.stored(entity), entity, store)
                for entity in entities
            ),
        )
    return store


def export_feeds(dataset: Dataset, store: Store, batch_filter: str = "true") -> None:
    """Write the raw tables to the store as CSV batch directories. ``batch_filter`` is a predicate on ``batch_date``."""
    for_each_entity(
        dataset.spark,
        lambda entity: write_batches(
            dataset.raw(entity).filter(batch_filter), entity, store.raw
        ),
    )


def import_bronze(dataset: Dataset, store: Store) -> None:
    """Append the dataset's bronze records to the store, with one table per entity."""

    def import_entity(entity: Entity) -> None:
        records = dataset.bronze().filter(col("entity") == entity.name)
        open_bronze_table(dataset.spark, store.bronze, entity.name).append(
            records, arrange=False
        )

    for_each_entity(dataset.spark, import_entity)
