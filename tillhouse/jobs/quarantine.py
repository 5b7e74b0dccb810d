"""Quarantine tables for invalid records: one table per entity, with one row per record and violated rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.frames import cached, literal_frame, union_all
from tillhouse.operators.rules import passes_rules, explode_rejections
from tillhouse.parallel import for_each_entity
from tillhouse.sources.folders import Location
from tillhouse.sources.layers import open_quarantine_table
from tillhouse.sources.tables import WriteTransaction


def quarantine(
    df: DataFrame,
    entity: Entity,
    quarantine_dir: Location,
    txn: WriteTransaction | None = None,
) -> None:
    """Append the typed records that fail validation to quarantine. Skip the write if there are none."""
    with cached(df.filter(~passes_rules(entity.rules))) as invalid_df:
        if invalid_df.count():
            append_rejections(invalid_df, entity, quarantine_dir, txn)


def append_rejections(
    df: DataFrame,
    entity: Entity,
    quarantine_dir: Location,
    txn: WriteTransaction | None = None,
) -> None:
    """Like :func:`quarantine`, but without the empty check, for callers that know some records are invalid."""
    metadata_columns = {
        "entity": lit(entity.name),
        "rejected_date": lit(datetime.now(UTC).date()),
    }
    rejections_df = explode_rejections(df, entity.rules).withColumns(metadata_columns)
    open_quarantine_table(df.sparkSession, quarantine_dir, entity).append(
        rejections_df, txn
    )


def read_quarantine(
    spark: SparkSession, quarantine_dir: Location, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Union the entities' quarantined rows, adding each key as the string ``record_key`` (JSON if composite)."""

    def read_entity(entity: Entity) -> DataFrame:
        df = open_quarantine_table(spark, quarantine_dir, entity).read()
        key_sql = (
            f"to_json(struct({', '.join(entity.keys)}))"
            if entity.keys[1:]
            else f"string({entity.key})"
        )
        return df.selectExpr(
            f"'{entity.name}' AS entity",
            f"{key_sql} AS record_key",
            "* EXCEPT (entity)",
        )

    return union_all(for_each_entity(spark, read_entity, entities).values())


def summarize_quarantine(spark: SparkSession, quarantine_dir: Location) -> DataFrame:
    """Count quarantined rows and distinct keys per rule, including rules with no violations, plus the overall total."""
    rule_keys = ["entity", "rejection_reason"]
    all_rules_df = literal_frame(
        spark,
        [(entity.name, name) for entity in ENTITIES for name, _ in entity.rules],
        "entity string, rejection_reason string",
    )
    quarantined_df = read_quarantine(spark, quarantine_dir)
    counts_df = quarantined_df.groupBy(*rule_keys).agg(
        expr("count(*) AS quarantined_rows"),
        expr("count(DISTINCT record_key) AS distinct_keys"),
    )
    return (
        all_rules_df.join(counts_df, rule_keys, "full")
        .fillna(0)
        .withColumn("total_quarantined", quarantined_df.selectExpr("count(*)").scalar())
    )
