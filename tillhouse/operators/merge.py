"""Upsert incoming rows into existing rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.frames import quote_columns, union_all


def merge(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at",),
    *,
    insert: bool = True,
    origin_as: str | None = None,
) -> DataFrame:
    """Upsert whole rows by key, keeping the existing row only if it is greater in ``order_by`` (nulls lowest).

    Each side must have one row per key. Schemas are merged by column name, with missing columns set to null.
    ``origin_as`` names an optional column recording whether the row was ``inserted``, ``replaced`` or ``kept``.

    With ``insert=False``, new keys are ignored. A small ``incoming_df`` can then be broadcast, so
    ``existing_df`` is neither shuffled nor sorted.
    """
    empty_df = union_all([existing_df, incoming_df]).limit(0)

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return union_all([empty_df, df]).selectExpr(
            *quote_columns(keys), f"struct(*) AS {alias}"
        )

    def build_sort_key(alias: str) -> str:
        return f"struct({', '.join(f'{alias}.{column}' for column in quote_columns(order_by))})"

    origin_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NULL OR {build_sort_key("old")} > {build_sort_key("new")} THEN 'kept'
                      ELSE 'replaced' END AS origin"""
    return (
        pack_as_struct(existing_df, "old")
        .join(
            pack_as_struct(incoming_df, "new"), list(keys), "full" if insert else "left"
        )
        .selectExpr("old", "new", origin_expr)
        .selectExpr("if(origin = 'kept', old, new) AS winner", "origin")
        .select("winner.*", *([col("origin").alias(origin_as)] if origin_as else []))
    )
