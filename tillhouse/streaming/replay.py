"""Replay tables as file streams for backfills and for testing checkpoint recovery."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_workspace
from tillhouse.streaming.runner import StreamJob


def replay(
    job: StreamJob,
    *tables: DataFrame,
    arrival_date_col: str = "batch_date",
    num_batches: int = 3,
) -> None:
    """Stream all rows of the tables through the job in about ``num_batches`` micro-batches.

    Each table becomes one input stream. The date partitions of the last batch are withheld until the first
    run terminates, then restored before the job restarts from its checkpoint.
    """
    spark = tables[0].sparkSession
    workspace = Folder(spark, create_workspace(spark, "replay"))
    input_streams, deferred_partitions = [], []
    for index, df in enumerate(tables):
        source_dir = f"feed-{index}"
        rebalanced_df = df.selectExpr("*", f"`{arrival_date_col}` AS day").hint(
            "rebalance", "day"
        )
        rebalanced_df.write.partitionBy("day").parquet(f"{workspace.path}/{source_dir}")
        partitions = [
            f"{source_dir}/{partition}" for partition in workspace.children(source_dir)
        ]
        deferred_partitions += partitions[
            ceil(len(partitions) * (num_batches - 1) / num_batches) :
        ]
        files_per_batch = (
            ceil(
                sum(len(workspace.children(partition)) for partition in partitions)
                / num_batches
            )
            or 1
        )
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        input_streams.append(
            reader.schema(df.schema).parquet(f"{workspace.path}/{source_dir}")
        )

    for partition in deferred_partitions:
        workspace.move(partition, f"later/{partition}")
    job.start(
        *input_streams, checkpoint_dir=f"{workspace.path}/checkpoint"
    ).awaitTermination()
    for partition in deferred_partitions:
        workspace.move(f"later/{partition}", partition)
    job.start(
        *input_streams, checkpoint_dir=f"{workspace.path}/checkpoint"
    ).awaitTermination()
