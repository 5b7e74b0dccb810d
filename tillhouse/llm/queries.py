"""Full-table queries that run the operators with production parameters. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``. Output files and
indexes are written to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.exact_dedup import build_index
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.license_templates import LICENSE_NAMES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import pack
from tillhouse.llm.quality import fit_quality
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import Encoding
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.sources.scratch import materialize, create_workspace

# Hold out 20% of the labels from training to evaluate the classifier.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3

SEQUENCE_END_ID = 2
FILE_END_ID = 1

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
      FROM documents)
WINDOW copies AS (PARTITION BY body)
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions, matched name and notice labels, and word coverage."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", f"filter(matches, found -> found.template < {len(LICENSE_NAMES)}) AS named"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coverage AS score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts at 0.8 Jaccard similarity on 5-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the copy retained by deduplication and the size of its duplicate group."""
    return build_index(
        read_table(spark, data_dir, "documents"), create_workspace(spark, "index")
    ).duplicates()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains exact or fuzzy matches of benchmark items, and its closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().per_document(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within its packed 4096-token sequence."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = create_workspace(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        Encoding.load(spark, FILE_END_ID),
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    return predict_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def warc_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    folder = create_workspace(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    scores = fit_quality(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})")).score(docs)
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks, with their token ids replaced by a checksum."""
    chunks = pack(docs, Encoding.load(docs.sparkSession, SEQUENCE_END_ID))
    columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return materialize(chunks.selectExpr(*columns))
