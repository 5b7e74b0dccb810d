"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import RaggedArray, run_start_mask
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_workspace

Columns = Sequence[Any]

# Target bytes of text per function call. Intermediate arrays need roughly 20x this much memory.
SLICE_BYTES = 4 << 20

# Spark tracks every (map task, partition) pair. Above this cap, each task processes several logical partitions.
MOST_TASKS = 100_000

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch. It must return the columns of ``schema`` as arrays or lists."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` iterates over a partition's batches in order and can keep state."""
    _ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def pack_by_partition(partition_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack each partition's entries into one row of arrays, which is much cheaper to shuffle than a row per entry."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    starts = np.flatnonzero(run_start_mask(partition_ids))
    bounds = np.append(starts, len(partition_ids))
    return [
        partition_ids[starts],
        *(RaggedArray(column[order], bounds).to_arrow() for column in columns),
    ]


def reduce_partitions(
    rows: DataFrame, num_partitions: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group rows from ``pack_by_partition`` by ``part`` and call ``func`` with each group's flattened columns."""
    _ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_group(table: pa.Table) -> pa.Table:
        columns = (pc.list_flatten(column).to_numpy() for column in table.columns[1:])
        reduced = _to_record_batch(func(*columns), arrow_schema)
        release_memory()
        return pa.Table.from_batches([reduced])

    return (
        repartition_evenly(rows, num_partitions, "part")
        .groupBy("part")
        .applyInArrow(reduce_group, schema)
    )


def repartition_evenly(rows: DataFrame, num_partitions: int, column: str) -> DataFrame:
    """Repartition by a ``column`` of ids below ``num_partitions``. Ids are spread evenly over tasks, round-robin."""
    return rows.repartitionById(min(num_partitions, MOST_TASKS), column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_rows(
    rows: Iterable[tuple], size: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Group a stream of rows into columnar batches of roughly ``SLICE_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size(row) + 8 * len(row)
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, and their allocators would otherwise hold peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    n_slices = max(1, round(row_sizes.sum() / SLICE_BYTES))
    starts = np.flatnonzero(
        run_start_mask(
            (np.cumsum(row_sizes) - row_sizes) * n_slices // (row_sizes.sum() + 1)
        )
    )
    for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
        yield batch.slice(start, length)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, even if it is not installed there."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        package_dir = Path(tillhouse.__file__).parent
        buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            folder = Folder(spark, create_workspace(spark, "library"))
            folder.create_bytes("tillhouse-tasks.zip", buffer.getvalue())
            context.addPyFile(f"{folder.uri}/tillhouse-tasks.zip")
        _shipped_contexts.add(context)
