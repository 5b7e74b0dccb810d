"""Data quality audits of the source feeds, run before or independently of loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    inline,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tillhouse.entities import Entity
from tillhouse.functions.casts import parse_as
from tillhouse.functions.csv_text import header_names
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.records import (
    get_declared_fields,
    get_latest_records,
    get_version_order,
)
from tillhouse.operators.rules import get_violated_rules, passes_rules
from tillhouse.sources.csv_batches import extract_entity


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each uploaded file's header against its entity's declared fields.

    ``status`` is ``ok``, ``reordered``, ``changed``, ``empty``, or ``ignored`` if the file matches no entity.
    """
    headers_df = files_df.select(
        "file_path",
        extract_entity("file_path").alias("entity"),
        header_names("content").alias("names"),
    )
    return headers_df.withColumn("fields", get_declared_fields("entity")).selectExpr(
        "file_path",
        "entity",
        """CASE WHEN entity IS NULL THEN 'ignored'
                WHEN size(names) = 0 THEN 'empty'
                WHEN names = fields THEN 'ok'
                WHEN sort_array(names) = sort_array(fields) THEN 'reordered'
                ELSE 'changed' END AS status""",
        "array_join(array_except(fields, names), ',') AS missing_columns",
        "if(entity IS NULL, NULL, array_join(filter(names, name -> NOT array_contains(fields, name)), ','))"
        " AS extra_columns",
    )


def profile_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Profile each field of a feed: blank, unparseable and padded counts, distinct typed values and max length.

    Fields are unpivoted in a single scan. Partial aggregation combines equal values before the shuffle.
    """

    def build_field_struct(name: str, sql_type: str) -> Column:
        parsed_value = parse_as(name, sql_type)
        canonical_value = (
            unix_micros(parsed_value) if sql_type == "timestamp" else parsed_value
        ).cast("string")
        return struct(
            expr(f"'{name}' AS field_name"),
            expr(f"`{name}` AS text"),
            canonical_value.alias("value"),
        )

    unpivoted_df = raw_df.select(
        inline(array(*(build_field_struct(*field) for field in entity.fields.items()))),
        expr("1 AS present"),
    )
    # Add a placeholder row per field so that an empty feed still reports every field.
    placeholders_df = literal_frame(
        raw_df.sparkSession, [(name,) for name in entity.fields], "field_name string"
    )
    return (
        union_all([unpivoted_df, placeholders_df])
        .groupBy("field_name")
        .agg(
            expr("count(present) AS row_count"),
            expr("count(present) - count_if(trim(text) <> '') AS blank_rows"),
            expr("count_if(trim(text) <> '' AND value IS NULL) AS unreadable_rows"),
            expr("count_if(trim(text) NOT IN ('', text)) AS padded_rows"),
            expr("count(DISTINCT value) AS distinct_values"),
            expr("max(length(text)) AS max_length"),
        )
    )


def batch_quality(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Count accepted and rejected records per daily batch, deduplicating each batch independently."""
    return (
        get_latest_records(
            records_df, entity, within=["batch_date"], count_as="versions"
        )
        .withColumn("hits", size(get_violated_rules(entity.rules)))
        .groupBy("batch_date")
        .agg(
            expr("sum(versions) AS input_rows"),
            expr("count(*) AS total_rows"),
            expr("count_if(hits = 0) AS accepted_rows"),
            expr("count_if(hits > 0) AS rejected_rows"),
            expr("sum(hits) AS rule_hits"),
        )
        .selectExpr("*", "rejected_rows / total_rows AS rejected_share")
    )


def superseded_valid_versions(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the last valid version of each key whose latest version is rejected.

    Each row also includes the rejected version's ``updated_at`` and its rejection reasons.
    """
    version_struct = struct(*get_version_order(records_df, entity))
    superseded_df = (
        records_df.dropna(subset=[entity.key])
        .groupBy(entity.key)
        .agg(
            F.max(version_struct).alias("newest"),
            F.max(when(passes_rules(entity.rules), version_struct)).alias("good"),
        )
        .filter("newest > good")
    )
    rejection_reasons = array_join(sort_array(get_violated_rules(entity.rules)), ",")
    return (
        superseded_df.select(entity.key, "newest.*", "good")
        .select(
            entity.key,
            "good.*",
            expr("updated_at AS rejected_updated_at"),
            rejection_reasons.alias("rejection_reasons"),
        )
        .select(*records_df.columns, "rejected_updated_at", "rejection_reasons")
    )
