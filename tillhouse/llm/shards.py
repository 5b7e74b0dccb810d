"""Binary shards that tasks write to shared storage, for formats that have no Spark writer.

Each task attempt writes uniquely named files and returns one row per file. Spark commits those rows as the folder's
*manifest*. Readers only open files listed there, so output from failed or speculative attempts is never read.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder, Location


class ShardDirectory:
    """A serialisable handle to a folder of shards. Tasks use it to access storage through Arrow filesystems."""

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._uri = Folder(spark, folder).uri

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        filesystem, folder = self._resolve()
        filesystem.create_dir(folder)
        name = f"{uuid4().hex}{suffix}"
        return name, filesystem.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        filesystem, folder = self._resolve()
        return filesystem.open_input_file(f"{folder}/{name}")

    def commit(self, files: DataFrame) -> DataFrame:
        """Run the job that writes the files and save its rows as the manifest. Fails if a manifest already exists."""
        files.write.parquet(f"{self._uri}/manifest")
        return files.sparkSession.read.parquet(f"{self._uri}/manifest")

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self._uri}/manifest")

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        if self._uri.startswith("file:"):
            return fs.LocalFileSystem(), self._uri.removeprefix("file:")
        return fs.FileSystem.from_uri(self._uri.replace("s3a://", "s3://", 1))


def repartition_per_file(files: DataFrame) -> DataFrame:
    """Repartition to as many partitions as files. The listing is so small that Spark would otherwise use one task."""
    return files.repartition(max(1, files.count()))
