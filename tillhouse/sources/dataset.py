"""Input datasets for ``plans``, backed by either a directory of Parquet tables or a store's layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.records import extract_payload_fields, typed
from tillhouse.sources.csv_batches import read_uploads
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.layers import (
    BRONZE_SCHEMA,
    Store,
    open_bronze_table,
    read_bronze,
    open_silver_table,
)


@dataclass(frozen=True)
class Dataset:
    """A directory of ``NAME.parquet`` tables, each a single file or a directory, read with explicit schemas."""

    spark: SparkSession
    data_dir: Location

    @staticmethod
    def open(spark: SparkSession, data_dir: Location) -> Dataset:
        """Open a directory as a ``StoreDataset`` if it has a bronze layer, otherwise as plain Parquet tables."""
        is_store = Folder(spark, data_dir).exists("bronze")
        return StoreDataset(spark, data_dir) if is_store else Dataset(spark, data_dir)

    def raw(self, entity: Entity) -> DataFrame:
        """Read ``raw_ENTITY``: daily export records as strings, one row per change, with ``batch_date``."""
        return self._read(
            f"raw_{entity.name}", f"{entity.text_schema}, batch_date date"
        )

    def typed(self, entity: Entity) -> DataFrame:
        """Return the raw records cast to their declared types."""
        return typed(self.raw(entity), entity)

    def stored(self, entity: Entity) -> DataFrame:
        """Read ``stored_ENTITY``: the silver snapshot from before the first export, one row per key."""
        return self._read(f"stored_{entity.name}", entity.schema)

    def all_stored(self) -> dict[str, DataFrame]:
        return {entity.name: self.stored(entity) for entity in ENTITIES}

    def bronze(self) -> DataFrame:
        """Read ``bronze_records``: JSON payloads for all entities, with lineage columns."""
        return self._read("bronze_records", BRONZE_SCHEMA)

    def uploads(self) -> DataFrame:
        """Read ``landing_files``: one row per uploaded file, with its full content."""
        return self._read("landing_files", "file_path string, content string")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")


class StoreDataset(Dataset):
    """A dataset backed by a store: raw feeds come from bronze, and stored tables from the current silver layer."""

    @property
    def _store(self) -> Store:
        return Store.under(self.data_dir)

    def raw(self, entity: Entity) -> DataFrame:
        raw_df = extract_payload_fields(
            open_bronze_table(self.spark, self._store.bronze, entity.name).read(),
            entity,
        )
        return raw_df.selectExpr(
            *entity.fields, "coalesce(batch_date, ingestion_date) AS batch_date"
        )

    def stored(self, entity: Entity) -> DataFrame:
        return (
            open_silver_table(self.spark, self._store.silver, entity)
            .read()
            .select(*entity.fields)
        )

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self._store.bronze)

    def uploads(self) -> DataFrame:
        return read_uploads(self.spark, self._store.landing)
