"""Parsing of uploaded CSV files, each stored as one ``file_path`` and ``content`` row and with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, get, to_json

from tillhouse.functions import csv_text
from tillhouse.sources.csv_batches import extract_entity


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Parse each ``ENTITY.csv`` into one row per record, with ``entity``, ``source_file`` and a JSON ``payload``.

    Values are keyed by their own file's header, including undeclared columns. Missing trailing values are
    omitted and extra values are dropped. JSON keys are sorted, so identical records have identical payloads
    regardless of column order. If a column name is duplicated, the first occurrence is used.
    """
    records_df = (
        files_df.select(
            extract_entity("file_path").alias("entity"),
            col("file_path").alias("source_file"),
            "content",
        )
        .filter("entity IS NOT NULL")
        # Use a generator so each file is split only once, although its records are referenced twice below.
        .select(
            "entity",
            "source_file",
            explode(array(csv_text.records("content"))).alias("records"),
        )
        .withColumn("names", csv_text.values(get("records", 0)))
        .withColumn(
            "columns",
            expr(
                "sort_array(transform(array_distinct(names), "
                "name -> struct(name, int(array_position(names, name)) - 1 AS place)))"
            ),
        )
        .selectExpr(
            "entity", "source_file", "columns", "posexplode(records) AS (line, record)"
        )
        .filter("line > 0")
    )
    payload_map = expr(
        "map_from_entries(filter(transform(columns, c -> struct(c.name, get(texts, c.place) AS text)), "
        "member -> member.text <> ''))"
    )
    return records_df.select(
        "entity",
        "source_file",
        "columns",
        explode(array(csv_text.values(col("record")))).alias("texts"),
    ).select("entity", "source_file", to_json(payload_map).alias("payload"))
