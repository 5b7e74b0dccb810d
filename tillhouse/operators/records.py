"""Parsing, casting, deduplication and validation of entity records from raw feeds and bronze payloads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.casts import parse_as, trim_to_null
from tillhouse.functions.payloads import parse_payload_fields
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import union_all
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.rules import passes_rules

# Arrival time of a record: bronze rows have an ingestion timestamp, exports have a batch date.
ARRIVAL_COLUMNS = ("ingestion_ts", "batch_date")
LINEAGE_COLUMNS = ("batch_id", "source_file", "source_system")


def normalize_strings(df: DataFrame, *, count_as: str | None = None) -> DataFrame:
    """Trim every string column and convert blanks to null.

    If ``count_as`` is set, add a column of that name with the number of values changed in each row.
    """
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    columns = {name: trim_to_null(name) for name in string_cols}
    if count_as:
        changed_exprs = [
            f"int(NOT `{name}` <=> nullif(trim(`{name}`), ''))" for name in string_cols
        ]
        columns[count_as] = expr(" + ".join(changed_exprs) or "0")
    return df.withColumns(columns)


def typed(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's fields to their declared types. Blank and unparseable values become null."""
    return raw_df.withColumns(
        {name: parse_as(name, sql_type) for name, sql_type in entity.fields.items()}
    )


def extract_payload_fields(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's bronze rows with its payload fields prepended as string columns.

    Unparseable payloads are flagged as ``malformed`` rather than dropped. The bronze columns are unchanged.
    """
    parsed_df = bronze_df.filter(f"entity = '{entity.name}'").select(
        # Use a generator to block predicate pushdown, which would parse the payload again for field filters.
        explode(array(parse_payload_fields("payload", entity.fields))).alias("_fields"),
        "*",
    )
    return parsed_df.selectExpr(
        "_fields.*", "_fields IS NULL AS malformed", "* EXCEPT (_fields)"
    )


def unpack(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Apply :func:`extract_payload_fields` and cast the fields to their declared types."""
    return typed(extract_payload_fields(bronze_df, entity), entity)


def normalize_lineage(df: DataFrame) -> DataFrame:
    return df.withColumns({name: trim_to_null(name) for name in LINEAGE_COLUMNS})


def with_partition_date(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the business date that partitions the entity's table, if it has one."""
    if entity.event_time is None:
        return df
    return df.withColumn(entity.date_column, utc_date(entity.event_time))


def get_version_order(df: DataFrame, entity: Entity) -> list[str]:
    """Return the columns that order a key's versions: change time, arrival time, then attributes as tie-breakers."""
    return [
        entity.changed_at,
        *(name for name in ARRIVAL_COLUMNS if name in df.columns),
        *entity.attributes,
    ]


def get_latest_records(
    df: DataFrame,
    entity: Entity,
    *,
    within: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate typed records to the latest version, valid or not, per entity key and ``within`` columns."""
    order_cols = [name for name in get_version_order(df, entity) if name not in within]
    return get_latest_per_key(
        df, [*entity.keys, *within], order_cols, count_as=count_as
    )


def filter_valid_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the typed records that pass all of the entity's rules, validating each version independently."""
    # Use a generator that emits zero or one row. A filter would be pushed below the casts and evaluate them again.
    valid_row_generator = explode(when(passes_rules(entity.rules), array(lit(1))))
    return df.select("*", valid_row_generator.alias("_once")).drop("_once")


def get_accepted_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's latest typed record if it is valid, with no fallback to older valid versions."""
    return filter_valid_records(get_latest_records(df, entity), entity)


def union_entities(
    build_df: Callable[[Entity], DataFrame], entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Union the results of ``build_df`` for each entity, prepending an ``entity`` name column."""
    return union_all(
        build_df(entity).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity in entities
    )


def get_declared_fields(entity_column: str) -> Column:
    """Return the field names, in declared order, of the entity named in ``entity_column``, or null if unknown."""
    cases = ", ".join(
        f"'{entity.name}', split('{' '.join(entity.fields)}', ' ')"
        for entity in ENTITIES
    )
    return expr(f"decode(`{entity_column}`, {cases}, NULL)")
