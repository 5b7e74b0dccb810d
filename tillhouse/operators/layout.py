"""Repartition DataFrames for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

# Skip the shuffle if the write produces at most two files per output partition, plus one for every few megabytes.
_FILES_PER_PARTITION = 2
_ROWS_PER_EXTRA_FILE = 100_000


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``df`` by ``partition_col`` only if its current partitioning would write many small files.

    Most tables and feeds are already stored by date. The check scans only that column, but ``df`` should be
    cheap to read twice.
    """
    files_df = df.groupBy(spark_partition_id(), partition_col).agg(
        expr("count(*) AS _rows")
    )
    partitions_df = files_df.groupBy(partition_col).agg(
        expr("count(*) AS _files"), expr("sum(_rows) AS _rows")
    )
    too_many_files = f"sum(_files) > {_FILES_PER_PARTITION} * count(*) + sum(_rows) DIV {_ROWS_PER_EXTRA_FILE}"
    return (
        df.hint("rebalance", partition_col)
        if partitions_df.selectExpr(too_many_files).first()[0]
        else df
    )
