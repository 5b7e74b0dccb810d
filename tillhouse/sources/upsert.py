"""Upsert into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct

from tillhouse.operators.frames import cached, quote_columns, union_all
from tillhouse.operators.joins import can_broadcast
from tillhouse.operators.layout import repartition_for_write
from tillhouse.operators.merge import merge
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.sources.tables import WriteTransaction, Table


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    txn: WriteTransaction | None = None,
    order: Sequence[str] = ("updated_at",),
) -> None:
    """Insert rows with new keys and update existing ones, unless the stored row is newer according to ``order``.

    ``source_df`` must have one row per key. It is read several times, so it should be cached. A row whose partition
    value changes is removed from its old partition, which is dropped if it becomes empty.

    Finding such rows requires scanning the other partitions. The scan reads only the keys and first ``order`` column,
    skips row groups outside the source key ranges, and avoids a shuffle if the source keys can be broadcast.
    If the matched keys can be broadcast, unchanged rows in rewritten partitions are also copied without a shuffle.
    """
    if table.settled().has_taken(txn):
        return
    entries = table.folders()
    if not entries:
        table.overwrite(source_df, txn)
    elif not all("=" in entry for entry in entries):
        target_df = table.read()
        inserts_df = source_df.join(
            target_df.join(source_df, list(keys), "left_semi"), list(keys), "left_anti"
        )
        table.overwrite(
            union_all(
                [merge(target_df, source_df, keys, order, insert=False), inserts_df]
            ),
            txn,
            arrange=False,
        )
    else:
        with cached(
            _find_existing_keys(table, source_df, keys, order[0])
        ) as matches_df:
            _merge_partitions(table, source_df, matches_df, keys, order, txn)


def _find_existing_keys(
    table: Table, source_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return source keys found in the table, flagged ``_stored``, with ``_changed_at`` and partition (``_place``)."""
    partition_col = table.partition_by[0]
    target_df = table.read().selectExpr(
        *quote_columns(keys),
        f"`{order_col}` AS _changed_at",
        f"`{partition_col}` AS _place",
    )
    matches_df = prune_by_key_ranges(target_df, source_df, keys[0], partition_col).join(
        source_df, list(keys), "left_semi"
    )
    return matches_df.withColumn("_stored", lit(True))


def _merge_partitions(
    table: Table,
    source_df: DataFrame,
    matches_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    txn: WriteTransaction | None,
) -> None:
    """Rewrite the old and new partitions of each source row, ignoring rows older than their stored version."""
    partition_col = table.partition_by[0]
    use_broadcast = can_broadcast(matches_df)
    changes_df = source_df.join(
        broadcast(matches_df) if use_broadcast else matches_df, list(keys), "left"
    ).filter(f"_changed_at IS NULL OR `{order[0]}` >= _changed_at")
    with nullcontext() if use_broadcast else cached(changes_df):
        partitions_expr = f"explode(array(`{partition_col}`, if(_stored, _place, `{partition_col}`))) AS `{partition_col}`"
        affected_partitions = table.partitions_of(
            changes_df.selectExpr(partitions_expr)
        )
        updates_df = changes_df.filter("_stored").select(
            quote_columns(source_df.columns)
        )
        inserts_df = changes_df.filter("_stored IS NULL").select(
            quote_columns(source_df.columns)
        )
        target_df, unchanged_dfs = table.read(affected_partitions), []
        if use_broadcast:
            matched_keys_df = broadcast(matches_df.select(quote_columns(keys)))
            unchanged_dfs = [
                repartition_for_write(target_df, partition_col).join(
                    matched_keys_df, list(keys), "left_anti"
                )
            ]
            target_df = target_df.join(matched_keys_df, list(keys), "left_semi").select(
                quote_columns(target_df.columns)
            )
        merged_df = union_all(
            [merge(target_df, updates_df, keys, order, insert=False), inserts_df]
        )
        table.replace(
            affected_partitions,
            union_all([merged_df.hint("rebalance", partition_col), *unchanged_dfs]),
            txn,
            arrange=False,
        )


def diff_since_version(table: Table, version: int, *columns: str) -> DataFrame:
    """Return the values of ``columns`` whose row count changed since ``version``, reading only rewritten partitions.

    ``gained`` is the net change in a value's row count, negative if the count decreased.
    """
    changed_partitions = table.changed_since(version)
    before_df = table.read(changed_partitions, version=version).selectExpr(
        *columns, "-1 AS sign"
    )
    after_df = table.read(changed_partitions).selectExpr(*columns, "1 AS sign")
    return (
        before_df.unionByName(after_df)
        .groupBy(*columns)
        .agg(expr("sum(sign) AS gained"))
        .filter("gained <> 0")
    )


def summarize_partition_changes(
    table: Table, version: int, keys: Sequence[str]
) -> DataFrame:
    """Summarize each partition since ``version``: row counts, inserted and moved keys, and whether it was rewritten.

    Only rewritten partitions are joined; the others are just counted.
    """
    partition_col = table.partition_by[0]
    changed_partitions = table.changed_since(version)
    before_df = table.read(changed_partitions, version=version).select(
        *keys, struct(partition_col).alias("old")
    )
    after_df = table.read(changed_partitions).select(
        *keys, struct(partition_col).alias("new")
    )
    changed_df = (
        before_df.join(after_df, list(keys), "full")
        .selectExpr(
            "*",
            "stack(2, old, true, false, new, false, true) AS (place, was_here, is_here)",
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "place.*",
            "was_here",
            "is_here",
            "old IS NULL AS is_new",
            "old <> new AS moved",
            "true AS touched",
        )
    )
    unchanged_df = table.read(table.partitions() - changed_partitions).selectExpr(
        partition_col, "true AS was_here", "true AS is_here", "false AS touched"
    )
    return (
        union_all([changed_df, unchanged_df])
        .groupBy(partition_col)
        .agg(
            expr("count_if(was_here) AS rows_before"),
            expr("count_if(is_here) AS rows_after"),
            expr("count_if(is_new) AS inserted"),
            expr("count_if(is_here AND moved) AS moved_in"),
            expr("count_if(was_here AND moved) AS moved_out"),
            expr("bool_or(touched) AS touched"),
        )
    )
