"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct, when


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls ordered lowest.

    The remaining columns break ties from left to right, so the result is independent of input order. Rows
    with a null in any key column are never deduplicated. ``count_as`` names an optional column holding
    the number of input rows that each output row represents.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of duplicates.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    # Identical null-key rows are shuffled as one row plus a count. Counting per input partition bounds the
    # number of copies that one task has to restore, and is independent of row order when a task is retried.
    null_key_group = when(
        has_null_key, struct(*sort_cols, spark_partition_id().alias("_partition"))
    )
    latest_df = (
        df.withColumn("_copy_group", null_key_group)
        .groupBy(*keys, "_copy_group")
        .agg(F.max(struct(*sort_cols)).alias("_row"), expr("count(*) AS _rows"))
    )
    exploded_df = latest_df.select(
        *keys,
        "_row.*",
        expr(
            "explode(if(_copy_group IS NULL, array(_rows), array_repeat(1L, int(_rows))))"
        ).alias(count_as or "_rows"),
    )
    return exploded_df.select(*df.columns, *([count_as] if count_as else []))
