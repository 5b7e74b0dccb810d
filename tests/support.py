"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.records import typed
from tillhouse.plans.sql import with_views
from tillhouse.sources.layers import Store

# One valid synthetic record per entity. Tests override only the fields they care about.
VALID_RECORDS = {
    "customers": "c1,c1@shop.example,Test Customer,Northtown,NT,2025-01-01,2025-05-01",
    "products": "p1,SKU-1,Test Kettle,kitchen,10.00,true,2025-05-01",
    "orders": "o1,c1,p1,2025-05-01T10:00:00,1,10.00,0.00,paid,2025-05-01T10:00:00",
    "transactions": "t1,o1,2025-05-01T10:05:00,pix,captured,10.00,BRL,2025-05-01T10:05:00",
    "events": "e1,c1,s1,2025-05-01T09:00:00,page_view,p1,mobile,2025-05-01T09:00:00",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def valid_record(entity: Entity) -> dict[str, Any]:
    return dict(zip(entity.fields, VALID_RECORDS[entity.name].split(",")))


def make_raw_df(
    spark: SparkSession, entity: Entity, *overrides: dict[str, Any]
) -> DataFrame:
    """Build a DataFrame of raw string rows, one per override applied to the entity's valid record."""
    defaults = valid_record(entity) | {"batch_date": date(2025, 5, 1)}
    rows = [
        [(defaults | override)[name] for name in defaults] for override in overrides
    ]
    return literal_frame(spark, rows, f"{entity.text_schema}, batch_date date")


def records(
    spark: SparkSession, entity: Entity, *overrides: dict[str, Any]
) -> DataFrame:
    return typed(make_raw_df(spark, entity, *overrides), entity)


def stored(
    spark: SparkSession, entity: Entity, *overrides: dict[str, Any]
) -> DataFrame:
    return records(spark, entity, *overrides).drop("batch_date")


def write_raw_csv(
    store: Store, entity: Entity, subdir: str, *overrides: dict[str, Any]
) -> Path:
    """Write the entity's CSV file under ``subdir`` of the raw layer, one row per override of its valid record."""
    path = Path(store.raw, subdir, f"{entity.name}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(entity.fields))
        writer.writeheader()
        writer.writerows(valid_record(entity) | override for override in overrides)
    return path


def corrupt_parquet_data(files: Iterable[Path]) -> None:
    """Overwrite the data pages of Parquet files with garbage bytes, leaving only the footers readable."""
    files = list(files)
    assert files
    for file in files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            b"PAR1".ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").write_bytes(b"")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(rows, key=sort_key)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as timezone-aware datetimes."""
    return arrow_to_tuples(df.selectExpr(*(columns or "*")).toArrow())


def open_dataset(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(dataset_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query_duckdb(result_df: DataFrame, dataset_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the dataset's tables, the shared views and ``result_df`` (registered as ``result``)."""
    with open_dataset(dataset_dir) as connection:
        connection.register("result", result_df.toArrow())
        return connection.sql(with_views(query)).fetchall()


def assert_matches_sql(actual: pa.Table, query: str, dataset_dir: str) -> None:
    """Assert that ``actual`` matches the query's schema and rows, with a relative tolerance of 1e-9 for floats."""
    with open_dataset(dataset_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(arrow_to_tuples(actual), arrow_to_tuples(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _values_match(value: Any, expected: Any) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9)
    return value == expected
