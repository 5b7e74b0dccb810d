"""Joins whose cost stays linear under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, struct

from tillhouse.functions.times import to_micros, time_bucket
from tillhouse.operators.frames import quote_columns, union_all
from tillhouse.operators.ordered import SkewAwareGrouping

# Config key for the maximum measured size, in bytes, of the broadcast side of a join.
BROADCAST_BYTES_CONF = "spark.tillhouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated hash table size of ``df`` is within the broadcast threshold.

    ``df`` should be materialized or cached, with a flat schema. AQE checks this too, but only after shuffling both sides.
    """
    var_length_cols = quote_columns(
        name for name, sql_type in df.dtypes if sql_type in ("string", "binary")
    )
    row_bytes_expr = " + ".join(
        [
            str(32 + 12 * len(df.columns)),
            *(f"coalesce(octet_length({column}), 0)" for column in var_length_cols),
        ]
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0) <= max_bytes


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Left join ``columns`` from a dimension table with one row per ``key``. Unmatched rows get nulls.

    There is no broadcast hint because dimension tables grow with the business. Spark broadcasts the table while
    its measured size allows, and otherwise splits the shuffle partitions skewed by hot keys.
    """
    return df.join(dimension_df.select(key, *columns), key, "left")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back onto ``df``, using null-safe equality on the join keys.

    AQE splits a skewed partition across tasks only if both sides of the join come directly from a shuffle.
    A plain equi-join would reuse the aggregate's partitioning and send all rows of a hot key to one task.
    The null-safe condition requires a different partitioning, so skew join optimization still applies.
    """
    aliases = {key: f"_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    grouping: SkewAwareGrouping,
    left_time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest ``history_df`` row with the same key at or before ``left_time_col``.

    ``order_by`` is the history timestamp column followed by any tiebreakers. The matched row is added as the
    struct ``match`` (null if there is none), and ``matches`` counts the key's history rows up to and including
    it. Both sides are unioned and sorted into one timeline, which avoids a many-to-many join.
    """
    history_time_col, *tiebreakers = order_by
    tiebreaker_cols = {f"_tie_{name}": col(name) for name in tiebreakers}
    history_cols = {
        "_time": col(history_time_col),
        "_side": lit(0),
        **tiebreaker_cols,
        "match": struct("*"),
    }
    timeline_df = union_all(
        [
            left_df.withColumns({"_time": col(left_time_col), "_side": lit(1)}),
            history_df.dropna(subset=[history_time_col])
            .withColumns(history_cols)
            .select(*grouping.keys, *history_cols),
        ]
    )
    sort_cols = ["_time", "_side", *tiebreaker_cols]
    matched_df = grouping.look_back(
        timeline_df,
        sort_cols,
        last={"match": col("match")},
        sums={"matches": expr("1 - _side")},
    )
    return matched_df.filter("_side = 1").select(*left_df.columns, "match", "matches")


def flag_followed_within(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    interval: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``: whether ``right_df`` has a same-key row in ``[left_time_col, left_time_col + interval]``.

    With time bucketed by ``interval``, that range covers the end of one bucket and the start of the next. Only
    two timestamps per key and bucket are needed: the latest in the bucket and the earliest in the next one.
    """
    bucket = time_bucket(right_time_col, interval)
    bucketed_df = right_df.dropna(subset=list(keys)).select(
        *keys,
        right_time_col,
        posexplode(array(bucket, bucket - 1)).alias("_ahead", "_cell"),
    )
    bounds_df = bucketed_df.groupBy(*keys, "_cell").agg(
        expr(f"max(`{right_time_col}`) FILTER (WHERE _ahead = 0) AS _last"),
        expr(f"min(`{right_time_col}`) FILTER (WHERE _ahead = 1) AS _next"),
    )
    flag_expr = f"(_last >= `{left_time_col}` OR unix_micros(_next) - unix_micros(`{left_time_col}`) <= {to_micros(interval)}) IS TRUE"
    return (
        join_aggregate(
            left_df.withColumn("_cell", time_bucket(left_time_col, interval)),
            bounds_df,
            [*keys, "_cell"],
            "left",
        )
        .withColumn(flag_col, expr(flag_expr))
        .drop("_cell", "_last", "_next")
    )
