"""Scan pruning for a large table that is about to be joined with a few days of data."""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Above this limit, adjacent ranges are merged. That may keep extra rows but never drops a match.
_MAX_RANGES = 16
_MAX_IN_LIST_KEYS = 10_000


def prune_by_key_ranges(
    df: DataFrame, keys_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Filter ``df`` to the min/max ``key`` range of each date in ``keys_df``, keeping a superset of the matches.

    Sequential IDs are clustered by day, and therefore by file. The range predicates are pushed down to the
    Parquet scan, which uses row group statistics to skip data outside them. With random IDs nothing is skipped.
    """
    ranges = (
        keys_df.dropna(subset=[key])
        .groupBy(date_col)
        .agg(F.min(key), F.max(key))
        .drop(date_col)
        .collect()
    )
    return df.filter(_build_range_predicate(key, ranges))


def prune_by_key_list(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`prune_by_key_ranges`, but for a small set of keys in files sorted by ``key``.

    Returns ``df`` unfiltered if there are more than ``_MAX_IN_LIST_KEYS`` distinct keys.
    """
    keys = keys_df.select(key).dropna().distinct().take(_MAX_IN_LIST_KEYS + 1)
    return (
        df
        if len(keys) > _MAX_IN_LIST_KEYS
        else df.filter(
            _build_range_predicate(key, [(value, value) for [value] in keys])
        )
    )


def _build_range_predicate(key: str, ranges: list[tuple[Any, Any]]) -> Column:
    return reduce(
        or_, (col(key).between(*bounds) for bounds in _merge_ranges(ranges)), lit(False)
    )


def _merge_ranges(ranges: list[tuple[Any, Any]]) -> list[tuple[Any, Any]]:
    """Merge the input into at most ``_MAX_RANGES`` disjoint ranges that cover all of it."""
    disjoint: list[tuple[Any, Any]] = []
    for low, high in sorted(ranges):
        if disjoint and low <= disjoint[-1][1]:
            disjoint[-1] = (disjoint[-1][0], max(disjoint[-1][1], high))
        else:
            disjoint.append((low, high))
    chunk_size = ceil(len(disjoint) / _MAX_RANGES) or 1
    chunks = (
        disjoint[start : start + chunk_size]
        for start in range(0, len(disjoint), chunk_size)
    )
    return [(chunk[0][0], chunk[-1][1]) for chunk in chunks]
