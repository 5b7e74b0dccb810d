"""Erasure of customers' account and event data from a store. Their orders and payments are retained."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from tillhouse.entities import CUSTOMERS, EVENTS
from tillhouse.functions.casts import trim_to_null
from tillhouse.functions.payloads import parse_payload_fields
from tillhouse.jobs.gold import GoldJob
from tillhouse.operators.joins import join_aggregate
from tillhouse.parallel import run_in_parallel
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.layers import Store, open_store_tables
from tillhouse.sources.scratch import Stage, staging
from tillhouse.sources.tables import Table


def erase_customers(
    spark: SparkSession,
    store: Store,
    customer_ids_df: DataFrame,
    disposal_dir: Location,
) -> None:
    """Delete each ``customer_id``'s customer and event rows from bronze, silver and quarantine, then refresh gold.

    A malformed payload is deleted if it contains one of the IDs in double quotes. Only affected partitions are
    rewritten. Bookmarks and the lineage of other rows are preserved. An interrupted erasure is safe to rerun.

    The files of all earlier table versions are then moved out of the layers into ``disposal_dir``, on the same file
    system. **They still contain the erased rows**: the library never physically deletes store data, so the caller
    must delete that directory. Raw exports and the streaming tables under ``gold/live`` are not modified.
    """
    pii_entities = [CUSTOMERS.name, EVENTS.name]
    with staging(spark) as stage:
        ids = stage(
            customer_ids_df.selectExpr("customer_id AS _id").dropna().distinct()
        )
        tables = [
            (layer, table)
            for (layer, name), table in open_store_tables(spark, store).items()
            if name in pii_entities
        ]
        run_in_parallel(
            spark,
            *(
                partial(_erase_from_table, table.settled(), layer, ids, stage)
                for layer, table in tables
            ),
        )
    GoldJob(spark, store.silver, store.gold, changed_dates_only=True).all_tables()

    disposal_folder = Folder(spark, disposal_dir)
    for (layer, name), table in open_store_tables(spark, store).items():
        for path in table.settled().superseded(keep_versions=1, writer_is_stopped=True):
            disposal_folder.take_in(path, f"{layer}/{name}/{uuid4().hex}")


def _erase_from_table(table: Table, layer: str, ids: DataFrame, stage: Stage) -> None:
    def add_match_columns(df: DataFrame) -> DataFrame:
        """Add the customer ID as ``_id`` and, if the payload is malformed, the raw payload as ``_broken``."""
        if layer == "silver":
            return df.selectExpr("*", "customer_id AS _id", "string(NULL) AS _broken")
        parsed_df = df.withColumn(
            "_fields", explode(array(parse_payload_fields("payload", ["customer_id"])))
        )
        keyed_df = parsed_df.selectExpr(
            "*",
            "_fields.customer_id AS _id",
            "if(_fields IS NULL, payload, NULL) AS _broken",
        )
        return keyed_df.withColumn("_id", trim_to_null("_id"))

    candidate_ids_sql = """explode(coalesce(split(_broken, '"'), array(_id))) AS _id"""
    candidates_df = add_match_columns(table.read()).selectExpr(
        *table.partition_by[:1], "_broken", candidate_ids_sql
    )
    matched_df = stage(
        join_aggregate(candidates_df, ids, ["_id"], "left_semi").drop("_id").distinct()
    )
    if matched_df.isEmpty():
        return
    partitions = table.partitions_of(matched_df) if table.partition_by else None
    existing_df = table.read(partitions)
    unmatched_df = join_aggregate(
        add_match_columns(existing_df), ids, ["_id"], "left_anti"
    )
    retained_malformed_df = unmatched_df.filter("_broken IS NOT NULL").join(
        matched_df.select("_broken"), "_broken", "left_anti"
    )
    retained_df = (
        unmatched_df.filter("_broken IS NULL")
        .unionByName(retained_malformed_df)
        .select(existing_df.columns)
    )
    if partitions is None:
        table.overwrite(retained_df)
    else:
        table.replace(partitions, retained_df)
