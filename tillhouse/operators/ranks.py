"""Exact ranking within groups of any size, used to compute exact medians and quintiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ordered import SkewAwareGrouping
from tillhouse.sources.scratch import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with row counts ``below`` it, ``equal`` to it and in ``total``.

    Spark's exact percentile collects all of a group's values in one task; this splits a large group into
    ranges and sorts them separately.
    """
    histogram = materialize(df.groupBy(*keys, value_col).agg(expr("count(*) AS equal")))
    totals = histogram.groupBy(*keys).agg(expr("sum(equal) AS total"))
    ranked = SkewAwareGrouping.of(histogram, *keys).look_back(
        histogram, [value_col], sums={"below": col("equal")}
    )
    return join_aggregate(ranked, totals, keys)
