"""Bronze layer audits: ingestion lineage and payload schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, expr

from tillhouse.functions.payloads import json_type, parse_payload_map
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.records import get_declared_fields


def lineage_audit(bronze_df: DataFrame) -> DataFrame:
    """Summarize ingested and re-ingested data per ingestion run, source system and entity.

    ``reread_records`` counts records from previously ingested files. ``new_payloads`` counts distinct payloads
    not seen before for the entity. Payloads are shuffled as SHA-256 digests, an eighth of their typical size.
    """
    run_keys = ["batch_id", "source_system", "entity"]
    file_reads_df = bronze_df.groupBy(*run_keys, "source_file", "ingestion_ts").agg(
        expr("count(*) AS records")
    )
    first_reads_df = file_reads_df.groupBy("source_file").agg(
        expr("min(ingestion_ts) AS first_ts")
    )
    file_stats_df = (
        join_aggregate(file_reads_df, first_reads_df, ["source_file"])
        .groupBy(*run_keys)
        .agg(
            expr("min(ingestion_ts) AS started_ts"),
            expr("sum(records) AS records"),
            expr("count(DISTINCT source_file) AS files"),
            expr("sum(if(first_ts < ingestion_ts, records, 0)) AS reread_records"),
        )
    )
    digests_df = bronze_df.groupBy(
        *run_keys, expr("unhex(sha2(payload, 256)) AS digest")
    ).agg(expr("min(ingestion_ts) AS seen_ts"))
    # Each window partition has one row per run containing the payload, regardless of duplicates within a run.
    payload_stats_df = (
        digests_df.selectExpr(
            *run_keys,
            "seen_ts = min(seen_ts) OVER (PARTITION BY entity, digest) AS is_new",
        )
        .groupBy(*run_keys)
        .agg(
            expr("count(*) AS distinct_payloads"),
            expr("count_if(is_new) AS new_payloads"),
        )
    )
    return file_stats_df.join(payload_stats_df, run_keys).select(
        *run_keys,
        "started_ts",
        "records",
        "files",
        "distinct_payloads",
        "reread_records",
        "new_payloads",
    )


def schema_drift(bronze_df: DataFrame) -> DataFrame:
    """List the top-level payload fields and JSON types of each entity, with first and last seen dates."""
    return (
        bronze_df.select(
            "entity",
            "ingestion_date",
            explode(parse_payload_map("payload")).alias("member_name", "value"),
        )
        .groupBy("entity", "member_name", json_type("value").alias("json_type"))
        .agg(
            array_contains(get_declared_fields("entity"), col("member_name"))
            .eqNullSafe(True)
            .alias("declared"),
            expr("count(*) AS records"),
            expr("min(ingestion_date) AS first_seen"),
            expr("max(ingestion_date) AS last_seen"),
        )
    )
