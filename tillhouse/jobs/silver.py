"""Bronze to silver: cast the records, deduplicate by key, quarantine invalid records and upsert the rest.

A run writes the table, the quarantine and the quality report, and only then advances the bookmark. All
three writes are tagged with the run number, which comes from the bookmark. This makes runs idempotent:
after a failure at any point, the retry gets the same run number and completed writes are not repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, struct, when

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.times import from_micros
from tillhouse.jobs.quarantine import append_rejections
from tillhouse.operators.frames import cached, literal_frame
from tillhouse.operators.layout import repartition_for_write
from tillhouse.operators.records import (
    ARRIVAL_COLUMNS,
    LINEAGE_COLUMNS,
    get_accepted_records,
    get_latest_records,
    extract_payload_fields,
    typed,
    unpack,
    filter_valid_records,
    with_partition_date,
    normalize_lineage,
)
from tillhouse.operators.rules import get_violated_rules, passes_rules
from tillhouse.parallel import for_each_entity, run_in_parallel
from tillhouse.sources.bookmarks import Bookmark
from tillhouse.sources.folders import Location
from tillhouse.sources.layers import (
    Store,
    open_bronze_table,
    open_quarantine_table,
    open_silver_table,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.upsert import upsert


class QualityReport(NamedTuple):
    """Data quality metrics for one entity in one run.

    Of the ``input_rows``, ``late_rows`` were skipped. Deduplicating the rest by key left ``total_rows``,
    each of which was either accepted or rejected. ``rule_hits`` is the number of quarantine rows.
    """

    entity: str
    run_no: int
    input_rows: int
    late_rows: int
    total_rows: int
    accepted_rows: int
    rejected_rows: int
    rule_hits: int
    newest_accepted: datetime | None


_REPORT_SCHEMA = (
    "entity string, run_no int, input_rows bigint, late_rows bigint, total_rows bigint, accepted_rows bigint, "
    "rejected_rows bigint, rule_hits bigint, newest_accepted timestamp, report_date date"
)


def report_table(spark: SparkSession, report_dir: Location, entity: Entity) -> Table:
    return Table(spark, f"{report_dir}/{entity.name}", ["report_date"], _REPORT_SCHEMA)


def transform(
    spark: SparkSession,
    store: Store,
    entities: Sequence[Entity] = ENTITIES,
    *,
    skip_late: bool = True,
) -> dict[str, QualityReport]:
    """Incrementally load bronze into silver for all entities in parallel. A missing entity is treated as empty.

    With ``skip_late``, records that changed before the entity's bookmark are counted and skipped.
    Otherwise they are merged like any other record, but never overwrite a newer row.
    """
    return for_each_entity(
        spark,
        lambda entity: transform_entity(spark, store, entity, skip_late=skip_late),
        entities,
    )


def transform_entity(
    spark: SparkSession, store: Store, entity: Entity, *, skip_late: bool = True
) -> QualityReport:
    """Process the entity's bronze rows ingested since its last run. Older partitions are not read."""
    bookmark = Bookmark(spark, store.bookmarks, entity.name)
    bronze_table = open_bronze_table(spark, store.bronze, entity.name)
    if bookmark.claimed_through:
        retry_df = _read_since_bookmark(bronze_table, bookmark).filter(
            col("ingestion_ts") <= bookmark.claimed_through
        )
        load(bronze_records(retry_df, entity), entity, store, skip_late=skip_late)
        bookmark = Bookmark(spark, store.bookmarks, entity.name)
    new_df = _read_since_bookmark(bronze_table, bookmark)
    max_ingestion_micros = new_df.selectExpr("unix_micros(max(ingestion_ts))").first()[
        0
    ]
    bookmark.claim(from_micros(max_ingestion_micros or 0))
    return load(bronze_records(new_df, entity), entity, store, skip_late=skip_late)


def _read_since_bookmark(bronze_table: Table, bookmark: Bookmark) -> DataFrame:
    watermark = bookmark.ingested_through
    if watermark is None:
        return bronze_table.read()
    partition_dates = [
        day
        for day in bronze_table.partitions()
        if day and day >= watermark.date().isoformat()
    ]
    return bronze_table.read(partition_dates).filter(col("ingestion_ts") > watermark)


def bronze_records(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse bronze rows into typed records with lineage columns, ready for :func:`load`.

    Only invalid records keep their ``original`` bronze row, which the quarantine needs. Shuffling the
    payloads of valid records too would double the cost of deduplication.
    """
    original = when(
        ~passes_rules(entity.rules), struct("payload", "source_file", "batch_id")
    )
    arrival_cols = [name for name in ARRIVAL_COLUMNS if name in bronze_df.columns]
    df = unpack(bronze_df, entity).select(
        *entity.fields, *arrival_cols, original.alias("original"), *LINEAGE_COLUMNS
    )
    return normalize_lineage(df)


def restore_original_columns(df: DataFrame) -> DataFrame:
    """Restore the payload and raw lineage columns of records parsed from bronze, for writing to quarantine."""
    if "original" not in df.columns:
        return df
    return df.drop("source_file", "batch_id").select("*", "original.*").drop("original")


def load(
    records_df: DataFrame, entity: Entity, store: Store, *, skip_late: bool = True
) -> QualityReport:
    """Load typed records as one run: write the outputs, then advance the bookmark."""
    bookmark = Bookmark(records_df.sparkSession, store.bookmarks, entity.name)
    report = write_outputs(records_df, entity, store, bookmark, skip_late=skip_late)
    bookmark.advance(report.newest_accepted)
    return report


def write_outputs(
    records_df: DataFrame,
    entity: Entity,
    store: Store,
    bookmark: Bookmark,
    *,
    skip_late: bool = True,
) -> QualityReport:
    """Write the silver table, quarantine and quality report from a single pass over the records. Idempotent."""
    spark = records_df.sparkSession
    run = bookmark.current_run()
    now = datetime.now(UTC)
    is_late = (
        col(entity.changed_at) < lit(bookmark.updated_at if skip_late else None)
    ).eqNullSafe(True)
    # Late records are only counted. Giving them the same key collapses them to one row per task before the shuffle.
    string_keys = [key for key in entity.keys if entity.fields[key] == "string"]
    masked_keys = {key: when(is_late, "").otherwise(col(key)) for key in string_keys}
    flagged_df = records_df.withColumns({"late": is_late} | masked_keys)

    with cached(
        get_latest_records(flagged_df, entity, within=["late"], count_as="versions")
    ) as latest_df:
        report = _build_quality_report(latest_df, entity, run.number)
        on_time_df = latest_df.filter("NOT late").drop("late", "versions")
        valid_df = _to_silver(
            on_time_df.filter(passes_rules(entity.rules)), entity, now
        )
        report_df = literal_frame(spark, [(*report, now.date())], _REPORT_SCHEMA)
        table = open_silver_table(spark, store.silver, entity)

        writes = [
            lambda: report_table(spark, store.reports, entity).append(
                report_df, run, arrange=False
            )
        ]
        if report.accepted_rows or not table.folders():
            writes.append(
                lambda: upsert(table, valid_df, entity.keys, run, [entity.changed_at])
            )
        if report.rejected_rows:
            restored_df = restore_original_columns(on_time_df).withColumn(
                "run_no", lit(run.number)
            )
            writes.append(
                lambda: append_rejections(restored_df, entity, store.quarantine, run)
            )
        run_in_parallel(spark, *writes)
    return report


def _build_quality_report(
    latest_df: DataFrame, entity: Entity, run_no: int
) -> QualityReport:
    *counts, max_accepted_micros = (
        latest_df.withColumn(
            "hits", when(~col("late"), size(get_violated_rules(entity.rules)))
        )
        .selectExpr(
            "coalesce(sum(versions), 0) AS input_rows",
            "coalesce(sum(versions) FILTER (WHERE late), 0) AS late_rows",
            "count(hits) AS total_rows",
            "count_if(hits = 0) AS accepted_rows",
            "count_if(hits > 0) AS rejected_rows",
            "coalesce(sum(hits), 0) AS rule_hits",
            f"unix_micros(max({entity.changed_at}) FILTER (WHERE hits = 0)) AS newest_accepted",
        )
        .first()
    )
    return QualityReport(entity.name, run_no, *counts, from_micros(max_accepted_micros))


def _to_silver(df: DataFrame, entity: Entity, processed_ts: datetime) -> DataFrame:
    return with_partition_date(
        df.drop("original").withColumn("processed_ts", lit(processed_ts)), entity
    )


def bootstrap_silver(rows: DataFrame, entity: Entity, store: Store) -> Table:
    """Initialize an entity's silver table from clean rows and set the bookmark to their latest change time."""
    spark = rows.sparkSession
    table = open_silver_table(spark, store.silver, entity)

    def write() -> None:
        if entity.date_column:
            table.overwrite(
                repartition_for_write(
                    with_partition_date(rows, entity), entity.date_column
                ),
                arrange=False,
            )
        else:
            table.overwrite(rows)

    _, max_micros = run_in_parallel(
        spark,
        write,
        lambda: rows.selectExpr(f"unix_micros(max({entity.changed_at}))").first()[0],
    )
    Bookmark(spark, store.bookmarks, entity.name).advance(from_micros(max_micros))
    return table


def rebuild_as_of(
    bronze_df: DataFrame, entity: Entity, as_of_date: date, target_dir: Location
) -> Table:
    """Rebuild the entity's table as of the end of the given ingestion date, in a separate directory."""
    records_df = bronze_records(
        bronze_df.filter(col("ingestion_date") <= as_of_date), entity
    )
    table = open_silver_table(bronze_df.sparkSession, target_dir, entity)
    table.overwrite(
        _to_silver(get_accepted_records(records_df, entity), entity, datetime.now(UTC))
    )
    return table


def reprocess_quarantine(
    spark: SparkSession, store: Store, entity: Entity, repairs: Mapping[str, str]
) -> int:
    """Revalidate quarantined payloads, upsert those that now pass, and return their distinct key count.

    ``repairs`` maps fields to SQL expressions over the raw string values, such as ``upper(currency)``. It can be
    empty if a rule was relaxed. Rows stay in the quarantine as an audit trail of what the source sent.
    """
    quarantine_df = open_quarantine_table(spark, store.quarantine, entity).read()
    raw_df = extract_payload_fields(
        quarantine_df.select("entity", "payload", *ARRIVAL_COLUMNS, *LINEAGE_COLUMNS),
        entity,
    )
    repaired_df = typed(
        raw_df.withColumns(
            {name: expr(f"string({sql})") for name, sql in repairs.items()}
        ),
        entity,
    )
    valid_df = normalize_lineage(
        filter_valid_records(repaired_df, entity).select(
            *entity.fields, *ARRIVAL_COLUMNS, *LINEAGE_COLUMNS
        )
    )
    with cached(
        _to_silver(get_latest_records(valid_df, entity), entity, datetime.now(UTC))
    ) as recovered_df:
        if recovered_count := recovered_df.count():
            # A later correction from the source takes precedence over the repaired record.
            table = open_silver_table(spark, store.silver, entity)
            upsert(
                table,
                recovered_df,
                entity.keys,
                order=[entity.changed_at, *ARRIVAL_COLUMNS],
            )
    return recovered_count
