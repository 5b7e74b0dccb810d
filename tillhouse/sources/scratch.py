"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_defaults, is_local
from tillhouse.sources.folders import Folder

Stage = Callable[[DataFrame], DataFrame]

_checkpoint_dir_lock = Lock()

_MATERIALIZE_SETTINGS = {
    # Shuffle files are no longer needed once the result is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are held off-heap twice: by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Create a unique scratch directory and return its path. It is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_reopen(df, create_workspace(df.sparkSession, "stage"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``materialize`` function for a job's intermediate results, which are deleted when the context exits."""
    with Folder(spark, get_checkpoint_dir(spark)).child_for_now("steps") as staging_dir:
        yield lambda df: _write_and_reopen(df, f"{staging_dir}/{uuid4().hex}")


def _write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_defaults(spark, _MATERIALIZE_SETTINGS):
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
