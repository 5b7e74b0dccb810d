"""Skew-aware window aggregates over each key's preceding rows, with hot keys split across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.sources.scratch import materialize

# Session config key for the row count at which a key is hot and is split across tasks. If unset, the
# threshold is half the average shuffle partition's row count, but no less than _MIN_HOT_KEY_ROWS.
HOT_KEY_ROWS_CONF = "spark.tillhouse.hotKeyRows"
_MIN_HOT_KEY_ROWS = 10_000

# Caps the broadcast size. Any key beyond this limit has under 1/10,000 of the rows and uses a regular window.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class SkewAwareGrouping:
    """A grouping by ``keys`` that tracks the hot keys, whose groups are too large for a single task."""

    keys: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> SkewAwareGrouping:
        """Detect hot keys by estimating group sizes from a sample of the key columns.

        The estimate only selects each key's execution path; both paths process all rows and give the same result.
        ``df`` can therefore be a cheaper, upstream version of the DataFrame that will be sorted.
        """
        spark = df.sparkSession
        configured_threshold = spark.conf.get(HOT_KEY_ROWS_CONF, None)
        min_rows = int(configured_threshold or _MIN_HOT_KEY_ROWS)
        fraction = min(1.0, 100 / min_rows)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        key_counts_df = sample_df.groupBy(*keys).agg(
            (count("*") / fraction).alias("_rows")
        )
        half_partition_rows = key_counts_df.select(
            F.sum("_rows") / 2 / int(spark.conf.get("spark.sql.shuffle.partitions"))
        ).scalar()
        threshold = (
            lit(min_rows)
            if configured_threshold
            else greatest(lit(min_rows), half_partition_rows)
        )
        hot_keys_df = (
            key_counts_df.filter(col("_rows") >= threshold)
            .orderBy(desc("_rows"))
            .select(*keys)
        )
        hot_keys = hot_keys_df.take(_MAX_HOT_KEYS)
        return cls(
            keys,
            literal_frame(spark, hot_keys, hot_keys_df.schema) if hot_keys else None,
        )

    def look_back(
        self,
        df: DataFrame,
        order_by: Sequence[str | Column],
        *,
        last: Mapping[str, Column] | None = None,
        sums: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window aggregates over the preceding rows with the same key, sorted by ``order_by``.

        ``last`` adds the last non-null value of each expression, and ``sums`` adds the sum of each (0 for the
        first row). This covers lag, lead (by reversing the order), row numbering and running totals.
        """
        last, sums = last or {}, sums or {}
        df = df.withColumns({**last, **sums})
        if self.hot is None:
            return _aggregate_preceding_rows(df, self.keys, order_by, last, sums)
        key = struct(*self.keys)
        hot_keys_df = broadcast(self.hot.select(key.alias("_hot")))
        regular_df, hot_df = (
            df.join(hot_keys_df, key == col("_hot"), how)
            for how in ("left_anti", "left_semi")
        )
        ranges_df = self._in_ranges(hot_df, order_by)
        carryover_df = broadcast(self._carried(ranges_df, last, sums))
        # Aggregate within each range (a regular key is a single range), then add the carryover from earlier ranges.
        return (
            _aggregate_preceding_rows(
                union_all([regular_df, ranges_df]),
                [*self.keys, "_range"],
                ["_place", *order_by],
                last,
                sums,
            )
            .join(carryover_df, struct(*self.keys, "_range") == col("_of"), "left")
            .withColumns(
                {name: coalesce(name, f"_carried_{name}") for name in last}
                | {
                    name: col(name) + coalesce(f"_carried_{name}", lit(0))
                    for name in sums
                }
            )
            .select(df.columns)
        )

    def _in_ranges(self, df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
        """Range-partition and sort the rows, adding the partition ID ``_range`` and the sort position ``_place``."""
        # The hash lets tied rows span partitions. Range boundaries are nondeterministic, so materialize the result.
        sort_cols = [*self.keys, *order_by, xxhash64(*df.columns)]
        return materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {
                    "_range": spark_partition_id(),
                    "_place": monotonically_increasing_id(),
                }
            )
        )

    def _carried(
        self,
        ranges_df: DataFrame,
        last: Mapping[str, Column],
        sums: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the carryover from earlier ranges: one row per range, plus one per hot key that starts mid-range."""
        range_totals_df = ranges_df.groupBy(*self.keys, "_range").agg(
            *(
                expr(
                    f"max_by(`{name}`, _place) FILTER (WHERE `{name}` IS NOT NULL) AS `{name}`"
                )
                for name in last
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
        return _aggregate_preceding_rows(
            range_totals_df, self.keys, ["_range"], last, sums
        ).select(
            struct(*self.keys, "_range").alias("_of"),
            *(col(name).alias(f"_carried_{name}") for name in (*last, *sums)),
        )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    last: Mapping[str, Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(preceding_window) for name in last}
        | {name: coalesce(F.sum(name).over(preceding_window), lit(0)) for name in sums}
    )
