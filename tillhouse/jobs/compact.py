"""Compaction of the small files created by repeated appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from tillhouse.entities import Entity
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.parallel import for_each_entity
from tillhouse.sources.layers import Store, open_bronze_table, open_quarantine_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming.follow import streams_of

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_store(
    spark: SparkSession, store: Store, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact the bronze and quarantine tables, and return the number of partitions rewritten per entity."""

    def compact_entity(entity: Entity) -> int:
        tables = (
            open_bronze_table(spark, store.bronze, entity.name),
            open_quarantine_table(spark, store.quarantine, entity),
        )
        return sum(compact(table, target_bytes) for table in tables)

    return for_each_entity(spark, compact_entity)


def compact_streams(
    spark: SparkSession, store: Store, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact the tables that streams append to, and return the number of partitions rewritten per stream.

    The streams must be stopped first.
    """
    tables_by_stream = {
        name: config.job.appended(spark) for name, config in streams_of(store).items()
    }
    return {
        name: sum(compact(table, target_bytes) for table in tables)
        for name, tables in tables_by_stream.items()
        if tables
    }


def compact_bronze(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a bronze table, and return each partition's control totals and file counts before and after."""
    before_df = materialize(
        file_layout(table).withColumnRenamed("files", "files_before")
    )
    compact(table, target_bytes)
    after_df = file_layout(table).withColumnRenamed("files", "files_after")
    return (
        union_all([table.read(), before_df, after_df])
        .groupBy(*table.partition_by)
        .agg(
            expr("count(payload) AS records"),
            expr("sum(length(payload)) AS payload_chars"),
            expr("count(DISTINCT source_file) AS source_files"),
            expr("max(files_before) AS files_before"),
            expr("max(files_after) AS files_after"),
        )
    )


def file_layout(table: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` in each partition directory of a table."""
    return (
        table.files()
        .groupBy(*table.partition_by)
        .agg(expr("count(*) AS files"), expr("sum(length) AS bytes"))
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions that have more files than their size requires, and return how many were rewritten.

    The rewrite is committed atomically at the end, so a failure leaves the old files in use. Partitions that
    are already compacted are not read, so a second call is a no-op.
    """
    layout_df = file_layout(table.settled())
    file_counts_df = layout_df.selectExpr(
        *table.partition_by, "files", f"ceil(bytes / {target_bytes}) AS wanted"
    )
    # One row per partition directory, so the number of dates bounds the data collected and broadcast.
    partition_stats = file_counts_df.collect()
    fragmented_partitions = {
        stats[0] for stats in partition_stats if stats.files > stats.wanted
    }
    if not fragmented_partitions:
        return 0

    # Use one task per output file. Each directory gets a contiguous range of task IDs starting at ``_first``.
    task_ranges, num_tasks = [], 0
    for stats in partition_stats:
        if stats[0] in fragmented_partitions:
            task_ranges.append((*stats[:-2], num_tasks, stats.wanted))
            num_tasks += stats.wanted
    task_ranges_df = broadcast(
        literal_frame(
            table.spark,
            task_ranges,
            file_counts_df.toDF(*table.partition_by, "_first", "_wanted").schema,
        )
    )
    df = table.read(fragmented_partitions)
    # Hash the row's position in its file: it is stable across task retries and distributes even duplicate rows.
    task_id = expr("int(_first + pmod(xxhash64(_place), _wanted))")
    assigned_df = join_aggregate(
        df.withColumn("_place", monotonically_increasing_id()),
        task_ranges_df,
        table.partition_by,
    )
    table.replace(
        fragmented_partitions,
        assigned_df.repartitionById(num_tasks, task_id).select(df.columns),
        arrange=False,
    )
    return len(fragmented_partitions)
