"""Tests for the gold job: metrics, full rebuilds, incremental refreshes and publishing."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import records, collect_sorted, stored
from tillhouse.entities import ENTITIES
from tillhouse.jobs.publish import Database, publish, get_serving_database
from tillhouse.jobs.silver import load
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.layers import GOLD_TABLES, open_gold_table
from tillhouse.sources.tables import Table

MAY_1 = date(2025, 5, 1)
ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def collect_gold_tables(spark, gold_dir):
    return {
        name: collect_sorted(open_gold_table(spark, gold_dir, name).read())
        for name in GOLD_TABLES
    }


def order_on(day, **overrides):
    return {"order_id": f"o{day}", "order_ts": f"2025-05-{day:02d}"} | overrides


@pytest.fixture
def serving(spark, tmp_path):
    """Return the embedded database, a unique table name, a table published under it and a DataFrame of new rows."""
    schema = "day date, state string, revenue decimal(35,2)"
    old_rows = [(MAY_1, "old", Decimal(1))]
    new_rows = [(None, None, None), (MAY_1, "long " * 9000, Decimal("-12.34"))]
    database = get_serving_database(spark, or_embedded=True)
    name = f"sales_{uuid4().hex[:8]}"
    table = Table(spark, tmp_path / "sales", ["day"])
    table.overwrite(literal_frame(spark, old_rows, schema))
    publish(spark, {name: table}, database)
    return database, name, table, literal_frame(spark, new_rows, schema)


def test_publish_replaces_existing_rows(spark, serving, tmp_path):
    database, name, _, new_df = serving
    new_table = Table(spark, tmp_path / "afresh", ["day"])
    new_table.overwrite(new_df)
    assert publish(spark, {name: new_table}, database) == {name: 2}
    assert collect_sorted(database.read(spark, name)) == collect_sorted(new_df)


def test_republish_writes_only_changed_partitions(spark, serving, monkeypatch):
    database, name, table, new_df = serving
    original_write, written_rows = Database.write, []
    monkeypatch.setattr(
        Database,
        "write",
        lambda self, df, *args: written_rows.extend(collect_sorted(df))
        or original_write(self, df, *args),
    )
    for partition_df in (new_df.filter("day IS NULL"), new_df.limit(0)):
        table.replace([None], partition_df)
        for _ in range(2):
            publish(spark, {name: table}, database)
        assert (written_rows, collect_sorted(database.read(spark, name))) == (
            [(None, None, None)],
            collect_sorted(table.read()),
        )


def test_task_retry_does_not_publish_duplicates(spark, serving, monkeypatch):
    database, name, table, new_df = serving
    original_write = Database.write
    pending_retries = [new_df]

    def write_with_retry(self, df, target, mode):
        original_write(
            self,
            (
                df.union(pending_retries.pop())
                if mode == "append" and pending_retries
                else df
            ),
            target,
            mode,
        )

    monkeypatch.setattr(Database, "write", write_with_retry)
    table.overwrite(new_df)
    publish(spark, {name: table}, database)
    assert (pending_retries, collect_sorted(database.read(spark, name))) == (
        [],
        collect_sorted(new_df),
    )


def test_failed_publish_leaves_all_tables_unchanged(spark, serving, tmp_path):
    database, name, table, new_df = serving
    publish(spark, {f"{name}_b": table}, database)
    old_rows = collect_sorted(table.read())
    incompatible_table = Table(spark, tmp_path / "misfit")
    table.overwrite(new_df)
    incompatible_table.overwrite(new_df.selectExpr("day AS unknown_there"))
    with pytest.raises(Exception, match="unknown_there"):
        publish(spark, {name: table, f"{name}_b": incompatible_table}, database)
    assert (
        collect_sorted(database.read(spark, name))
        == collect_sorted(database.read(spark, f"{name}_b"))
        == old_rows
    )


def test_decimals_are_narrowed_only_when_required_and_overflow_raises(
    spark, serving, setting, monkeypatch
):
    database, name, *_ = serving
    setting("spark.sql.ansi.enabled", "false")
    large_decimal_df = literal_frame(
        spark, [(Decimal(10**32),)], "revenue decimal(35,2)"
    )
    with pytest.raises(Exception, match="does not fit"):
        database.write(large_decimal_df, name, "append")
    written_dtypes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_: written_dtypes.extend(writer._df.dtypes),
    )
    Database("jdbc:postgresql://serving.example/shop").write(
        large_decimal_df, name, "append"
    )
    assert written_dtypes == [("revenue", "decimal(35,2)")]
