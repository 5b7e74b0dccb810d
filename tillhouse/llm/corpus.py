"""Corpus helpers for reading text tables, deduplicating by id, and joining by id without shuffling the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, max_by, struct

from tillhouse.operators.frames import quote_columns
from tillhouse.sources.folders import Location

# Broadcast join threshold in rows. With a few numeric columns per row, this is about 100 MB.
MOST_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    return coalesce(column, lit("")).alias(column)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``content`` per id, breaking ties on the other columns.

    Ids are almost always unique, so checking the id column first usually avoids shuffling the text.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).agg(count("*").alias("rows")).filter("rows > 1").isEmpty():
        return rows
    record = struct(*quote_columns(rows.columns))
    return (
        rows.groupBy(key)
        .agg(max_by(record, struct(content, record.cast("string"))).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs_df: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` (cast to long) and a ``text`` per document, both non-null."""
    return deduplicate_by_id(
        docs_df.select(col("doc_id").cast("long"), null_to_empty("text"))
    )


def join_by_id(
    rows: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join wide ``rows`` with a materialized ``lookup_df`` that has a few numeric columns per id.

    Triggers a count of ``lookup_df``. If it is small enough it is broadcast, which avoids shuffling the text;
    otherwise both sides are shuffled. The result is the same either way.
    """
    return rows.join(
        broadcast(lookup_df) if lookup_df.count() <= MOST_BROADCAST_IDS else lookup_df,
        key,
        how,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
