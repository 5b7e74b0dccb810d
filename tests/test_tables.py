"""Tests for table storage: atomic writes, upserts, compaction and bookmarks."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import collect_sorted, parse_utc
from tillhouse.jobs.compact import compact, compact_bronze, file_layout
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.merge import merge
from tillhouse.sources.bookmarks import Bookmark
from tillhouse.sources.folders import ConcurrentWriteError, Folder
from tillhouse.sources.tables import WriteTransaction, Table
from tillhouse.sources.upsert import (
    diff_since_version,
    summarize_partition_changes,
    upsert,
)

SCHEMA = "id string, updated_at int, note string, day date"
MAY_1, MAY_2, MAY_3 = (date(2025, 5, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_frame(spark, values, SCHEMA)


@pytest.fixture
def dated(spark, tmp_path):
    return Table(spark, tmp_path / "a table", ["day"], SCHEMA)


@pytest.fixture(params=[[], ["day"]], ids=["unpartitioned", "partitioned"])
def table(request, spark, tmp_path):
    return Table(spark, tmp_path / "table", request.param, SCHEMA)


def reopen_table(table):
    return Table(table.spark, table.path, table.partition_by, SCHEMA)


def test_missing_and_empty_tables_are_readable(table, rows):
    assert collect_sorted(table.read()) == []
    table.overwrite(rows())
    assert (
        Table(table.spark, table.path, table.partition_by).read().dtypes
        == rows().dtypes
    )


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def test_round_trip_preserves_values_and_null_partitions(table, rows):
    input_df = rows(
        ("a", 1, "", MAY_1), ("b", None, None, None), ("c", 2, "x", date(1500, 1, 1))
    )
    table.append(input_df)
    assert collect_sorted(reopen_table(table).read()) == collect_sorted(input_df)
    assert {path.name[-15:] for path in Path(table.path).rglob("part-*")} == {
        ".snappy.parquet"
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_table_can_be_overwritten_from_its_own_rows(table, rows, setting, adaptive):
    setting("spark.sql.adaptive.enabled", adaptive)
    table.overwrite(rows(("a", 1, "x", MAY_1), ("b", 1, "x", MAY_2)))
    table.overwrite(table.read().filter("id = 'b'"))
    assert collect_sorted(reopen_table(table).read()) == [("b", 1, "x", MAY_2)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1, "x", MAY_1)))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(table.read().filter("raise_error(id) IS NULL"))
    assert collect_sorted(reopen_table(table).read()) == [("a", 1, "x", MAY_1)]


def test_uncommitted_files_are_not_visible(table, rows):
    concurrent_writer = reopen_table(table)
    table.append(rows(("a", 1, "first", MAY_1)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(rows(("a", 1, "second", MAY_1)))
    assert collect_sorted(reopen_table(table).read(), "note") == [("first",)]


def test_reader_keeps_its_snapshot_after_overwrite(table, rows):
    table.overwrite(rows(("a", 1, "old", MAY_1)))
    reader = reopen_table(table)
    stale_df = table.read()
    table.overwrite(rows(("a", 2, "new", MAY_1)))
    assert (
        collect_sorted(reader.read(), "note")
        == collect_sorted(table.read(version=1), "note")
        == [("old",)]
    )
    assert table.superseded(keep_versions=2) == []
    assert collect_sorted(
        table.spark.read.parquet(*table.superseded(keep_versions=1)), "note"
    ) == [("old",)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_time_travel_across_append_upsert_and_overwrite(table, rows):
    writes = [
        lambda: table.append(rows(("a", 1, "x", MAY_1))),
        lambda: table.append(rows(("b", 1, "x", MAY_1), ("c", 1, "x", MAY_2))),
        lambda: upsert(table, rows(("c", 2, "y", MAY_3)), ["id"]),
        lambda: table.append(rows(("d", 1, "x", MAY_2), ("e", 1, "x", MAY_3))),
        lambda: table.overwrite(rows(("f", 1, "x", MAY_1))),
    ]
    snapshots = [write() or collect_sorted(table.read()) for write in writes]
    assert [len(snapshot) for snapshot in snapshots] == [1, 3, 3, 5, 1]
    assert [
        collect_sorted(reopen_table(table).read(version=version))
        for version in range(6)
    ] == [[], *snapshots]


def test_orphan_files_are_superseded_after_next_commit(table, rows, outage):
    with outage(Path(table.path).parent), pytest.raises(OSError, match="outage"):
        table.append(rows(("a", 1, "lost", MAY_1)))
    assert table.superseded() == []
    table.append(rows(("a", 1, "kept", MAY_1)))
    assert collect_sorted(table.spark.read.parquet(*table.superseded()), "note") == [
        ("lost",)
    ]


def read_with_external_readers(table):
    """Read the table directory as plain Parquet with Spark and DuckDB, assert they match and return the rows."""
    spark_df = table.spark.read.parquet(table.path)
    duckdb_rel = duckdb.read_parquet(
        f"{table.path}/**/*.parquet", hive_partitioning=True
    )
    assert (spark_df.columns, collect_sorted(spark_df)) == (
        duckdb_rel.columns,
        sorted(duckdb_rel.fetchall()),
    )
    return collect_sorted(spark_df)


def test_external_readers_see_only_current_rows(table, rows, outage):
    for _ in range(2):
        table.overwrite(rows(("a", 1, "old", MAY_1), ("b", 1, "old", MAY_2)))
    upsert(table, rows(("a", 2, "new", MAY_3)), ["id"])
    table.append(rows(("c", 1, "new", MAY_3)))
    if table.partition_by:
        assert compact(table) == 1
    with outage(Path(table.path).parent), pytest.raises(OSError, match="outage"):
        table.overwrite(rows(("lost", 1, "x", MAY_1)))
    assert read_with_external_readers(table) == [
        ("a", 2, "new", MAY_3),
        ("b", 1, "old", MAY_2),
        ("c", 1, "new", MAY_3),
    ]
    assert not Path(table.path, "day=2025-05-01").exists()


@pytest.mark.parametrize(
    ("whole", "moves"),
    [(True, 1), (True, 2), *((False, moves) for moves in range(1, 5))],
)
def test_write_interrupted_between_moves_is_atomic_and_completes_on_retry(
    dated, rows, monkeypatch, whole, moves
):
    dated.overwrite(rows(("a", 1, "old", MAY_1), ("b", 1, "old", MAY_2)))
    new_rows = [("c", 1, "new", MAY_1), ("d", 1, "new", MAY_2)]
    original_move = Folder.move
    allowed_moves = iter(range(moves))
    expected = new_rows if whole else [("b", 1, "old", MAY_2), *new_rows]

    def replace_partitions(table):
        table.replace(
            [MAY_1, MAY_2] if whole else [MAY_1],
            rows(*new_rows),
            WriteTransaction("writer", 0),
        )

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", move_or_fail)
        replace_partitions(dated)
    assert collect_sorted(reopen_table(dated).read()) == expected
    assert collect_sorted(reopen_table(dated).read(version=1), "id") == [("a",), ("b",)]
    assert reopen_table(dated).superseded(keep_versions=1) == []
    replace_partitions(reopen_table(dated))
    assert read_with_external_readers(dated) == expected


def test_write_transactions_are_idempotent(table, rows):
    for txn in (
        WriteTransaction("one", 0),
        WriteTransaction("one", 0),
        WriteTransaction("two", 0),
        WriteTransaction("one", 1),
        WriteTransaction("one", 0),
    ):
        reopen_table(table).append(rows((txn.writer, txn.number, None, MAY_1)), txn)
    assert collect_sorted(reopen_table(table).read(), "id", "updated_at") == [
        ("one", 0),
        ("one", 1),
        ("two", 0),
    ]


def test_plain_parquet_directory_is_converted_to_table(table, rows):
    rows(("a", 1, "old", MAY_1), ("b", 1, "old", MAY_2)).write.parquet(
        table.path, partitionBy=table.partition_by
    )
    upsert(table, rows(("a", 2, "new", MAY_3)), ["id"])
    assert collect_sorted(reopen_table(table).read()) == [
        ("a", 2, "new", MAY_3),
        ("b", 1, "old", MAY_2),
    ]


def test_converted_table_merges_schemas_across_partitions(dated, rows):
    rows(("a", 1, "old", MAY_1)).write.parquet(dated.path, partitionBy="day")
    with_coupon_df = rows(("b", 1, "old", MAY_2), ("c", 1, "old", MAY_2)).selectExpr(
        "*", "'SAVE' AS coupon"
    )
    with_coupon_df.write.parquet(dated.path, mode="append", partitionBy="day")
    upsert(dated, rows(("b", 2, "new", MAY_2)), ["id"])
    assert collect_sorted(reopen_table(dated).read(), "id", "coupon") == [
        ("a", None),
        ("b", None),
        ("c", "SAVE"),
    ]


def test_upsert_preserves_column_named_origin(table, rows):
    for updated_at in (1, 2):
        upsert(
            table,
            rows(("a", updated_at, "x", MAY_1)).selectExpr(
                "*", f"'shop {updated_at}' AS origin"
            ),
            ["id"],
        )
    assert collect_sorted(table.read(), "origin") == [("shop 2",)]


def test_read_prunes_unrequested_partitions(dated, rows):
    dated.overwrite(
        rows(("a", 1, "x", MAY_1), ("b", 1, "x", MAY_2), ("c", 1, "x", None))
    )
    pruned_df = dated.read([MAY_2, None, MAY_3])
    assert (collect_sorted(pruned_df, "id"), len(pruned_df.inputFiles())) == (
        [("b",), ("c",)],
        2,
    )


def test_append_rejects_column_type_change(table, rows):
    table.append(rows(("a", 1, "x", MAY_1)))
    with pytest.raises(TypeError, match="updated_at"):
        table.append(table.read().selectExpr("id", "string(updated_at)", "day"))


def test_merge_labels_rows_as_kept_inserted_or_replaced(rows):
    existing_df = rows(
        *(
            (key, 5, "old", MAY_1)
            for key in ("alone", "newer", "older", "tie", "undated")
        )
    )
    updated_at_by_key = {"fresh": 1, "newer": 6, "older": 4, "tie": 5, "undated": None}
    incoming_df = rows(
        *(
            (key, updated_at, None, MAY_1)
            for key, updated_at in updated_at_by_key.items()
        )
    )
    assert collect_sorted(
        merge(existing_df, incoming_df, ["id"], origin_as="origin"),
        "id",
        "note",
        "origin",
    ) == [
        ("alone", "old", "kept"),
        ("fresh", None, "inserted"),
        ("newer", None, "replaced"),
        ("older", "old", "kept"),
        ("tie", None, "replaced"),
        ("undated", "old", "kept"),
    ]


def test_upsert_replaces_entire_row_unless_existing_is_newer(table, rows):
    upsert(
        table,
        rows(("a", 5, "old", MAY_1), ("b", 5, "old", MAY_1), ("c", None, "old", None)),
        ["id"],
    )
    updates_df = rows(
        ("a", 5, None, MAY_2),
        ("b", None, "new", MAY_2),
        ("c", None, "new", MAY_1),
        ("d", 1, "new", None),
    )
    for _ in range(2):
        upsert(table, updates_df, ["id"])
        assert collect_sorted(table.read()) == [
            ("a", 5, None, MAY_2),
            ("b", 5, "old", MAY_1),
            ("c", None, "new", MAY_1),
            ("d", 1, "new", None),
        ]


def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(dated, rows):
    dated.overwrite(rows(("moves", 1, "x", MAY_1), ("stays", 5, "x", MAY_2)))
    unaffected_files = dated.read([MAY_2]).inputFiles()
    upsert(
        dated,
        rows(
            ("moves", 2, "x", MAY_3),
            ("stays", 4, "late", MAY_1),
            ("new", 1, "x", MAY_3),
        ),
        ["id"],
    )
    assert dated.partitions() == {"2025-05-02", "2025-05-03"}
    assert dated.read([MAY_2]).inputFiles() == unaffected_files
    assert collect_sorted(diff_since_version(dated, 1, "id", "note")) == [
        ("new", "x", 1)
    ]
    assert collect_sorted(summarize_partition_changes(dated, 1, ["id"])) == [
        (MAY_1, 1, 0, 0, 0, 1, True),
        (MAY_2, 1, 1, 0, 0, 0, False),
        (MAY_3, 0, 2, 1, 1, 0, True),
    ]


def test_upsert_evolves_schema_without_dropping_columns(table, rows):
    table.overwrite(rows(("a", 1, "old", MAY_1), ("b", 1, "old", MAY_2)))
    upsert(
        table,
        rows(("a", 2, None, MAY_1)).selectExpr(
            "'app' AS channel", "day", "updated_at", "id"
        ),
        ["id"],
    )
    assert collect_sorted(reopen_table(table).read(), "id", "note", "channel") == [
        ("a", None, "app"),
        ("b", "old", None),
    ]


def test_compaction_merges_only_fragmented_partitions(dated, rows):
    dated.append(
        rows(("a", 1, "x", MAY_1), ("b", 1, "x", MAY_2), ("c", 1, "x", None)),
        WriteTransaction("writer", 0),
    )
    dated.append(rows(("a", 1, "x", MAY_1), ("d", 1, "x", None)))
    rows_before = collect_sorted(dated.read())
    unfragmented_files = dated.read([MAY_2]).inputFiles()
    assert (compact(dated), compact(dated)) == (2, 0)
    assert collect_sorted(dated.read()) == rows_before
    assert collect_sorted(file_layout(dated), "files") == [(1,)] * 3
    assert dated.read([MAY_2]).inputFiles() == unfragmented_files
    assert dated.has_taken(WriteTransaction("writer", 0))


def test_compaction_splits_large_partition_into_target_size_files(spark, dated):
    large_df = spark.range(0, 12_000, numPartitions=12).selectExpr(
        "sha2(string(id), 256) AS id", "DATE '2025-05-01' day"
    )
    dated.append(large_df, arrange=False)
    target_bytes = file_layout(dated).first().bytes // 3 + 1
    compact(dated, target_bytes)
    file_sizes = [length for (length,) in collect_sorted(dated.files(), "length")]
    assert len(file_sizes) == 3 and all(
        0.8 * target_bytes < size < 1.2 * target_bytes for size in file_sizes
    )
    assert collect_sorted(dated.read(), "id") == collect_sorted(large_df, "id")


def test_compact_bronze_reports_file_and_content_stats(spark, tmp_path):
    table = Table(spark, tmp_path / "bronze", ["day"])
    for row in (
        ("{}", "a.csv", MAY_1),
        ('{"a":1}', "b.csv", MAY_1),
        ("{}", "a.csv", MAY_2),
    ):
        table.append(
            literal_frame(spark, [row], "payload string, source_file string, day date")
        )
    assert collect_sorted(compact_bronze(table)) == [
        (MAY_1, 2, 9, 2, 2, 1),
        (MAY_2, 1, 2, 1, 1, 1),
    ]


def test_bookmarks_are_per_entity_and_monotonic(spark, tmp_path):
    Bookmark(spark, tmp_path, "orders").advance(
        datetime.fromisoformat("2025-05-10T09:00:00.000001-03:00")
    )
    Bookmark(spark, tmp_path, "products").advance(parse_utc("2025-01-01"))
    for stale_ts in (parse_utc("2025-05-01"), None):
        Bookmark(spark, tmp_path, "orders").advance(stale_ts)
    assert Bookmark(spark, tmp_path, "orders").updated_at == parse_utc(
        "2025-05-10T12:00:00.000001"
    )
    assert Bookmark(spark, tmp_path, "products").updated_at == parse_utc("2025-01-01")
    assert Bookmark(spark, tmp_path, "events").updated_at is None
