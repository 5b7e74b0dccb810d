"""SparkSession setup with defaults tuned for these jobs. Job results do not depend on these settings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_EXECUTION_DEFAULTS = {
    # Split skewed partitions even if that adds a downstream shuffle or the result is cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_CLUSTER_DEFAULTS = {
    # Size partitions, and therefore output files, by bytes rather than by the cluster's core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}

_LOCAL_DEFAULTS = {
    # Even a report of a few megabytes has one file per day. Coalescing to a single task would write them serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Local runs have a few small partitions, so a skewed one never reaches Spark's cluster-scale thresholds.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Local files are cheap to open. With the 4 MB default, one task gets all the large files and the rest get tiny ones.
    "spark.sql.files.openCostInBytes": "256k",
    # On a local disk, listing years of partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_FORMAT_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = (
        SparkSession.builder.appName("tillhouse").config("spark.ui.enabled", "false")
        # Capturing the Python call site of every column expression costs more than building the plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _set_missing_configs(spark, _FORMAT_DEFAULTS)
    apply_execution_defaults(spark)
    return spark


def apply_execution_defaults(spark: SparkSession) -> None:
    """Apply execution defaults to an existing session. They never affect results or override explicit settings."""
    cores = spark.sparkContext.defaultParallelism
    defaults, shuffle_partitions = (
        (_LOCAL_DEFAULTS, cores)
        if is_local(spark)
        else (_CLUSTER_DEFAULTS, max(200, 4 * cores))
    )
    _set_missing_configs(
        spark,
        _EXECUTION_DEFAULTS
        | defaults
        | {"spark.sql.shuffle.partitions": str(shuffle_partitions)},
    )


def is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
