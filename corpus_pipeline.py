"""From raw documents to packed training sequences: filter by quality, remove copies and benchmark items, and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Rows with a null
``doc_id`` are dropped, and duplicate ids are resolved by keeping the row with the greatest text. Null text is treated
as an empty string, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import join_by_id, deduplicate_by_id, read_table
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.exact_dedup import build_index
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.queries import packing_plan, predict_quality
from tillhouse.operators.frames import quote_columns
from tillhouse.session import create_session
from tillhouse.sources.scratch import materialize, staging, create_workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. If there are no labels, keep all documents."""
    return _exclude_documents(
        docs,
        predict_quality(docs, read_table(spark, sf_dir, "labels")).filter(
            "predicted = 0"
        ),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group."""
    return _exclude_documents(
        docs,
        build_index(docs, create_workspace(spark, "index"))
        .duplicates()
        .filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component at Jaccard similarity >= 0.8. Blank documents are kept."""
    return _exclude_documents(
        docs, JaccardJoin().classes(docs).filter("doc_id <> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return _exclude_documents(
        docs, Decontaminator().matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 4096-token sequences, returning one row per document chunk."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    remaining_df = join_by_id(
        deduplicate_by_id(docs), materialize(excluded_df.select("doc_id")), "left_anti"
    )
    return remaining_df.select(quote_columns(docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("result_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.result_dir)
