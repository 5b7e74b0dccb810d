"""Read and write WARC archives, deduplicating identical payloads on write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tillhouse.llm.corpus import join_by_id, deduplicate_by_id, null_to_empty
from tillhouse.llm.shards import ShardDirectory, repartition_per_file
from tillhouse.llm.tasks import Columns, batch_rows, map_partitions, iter_rows
from tillhouse.llm.warc_records import (
    Record,
    WarcError,
    gzip_record,
    format_digest,
    encode_message,
    read_records,
)
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.scratch import staging

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record ids have the form <urn:page:{run_id}:{page_id}>.
_RECORD_ID = re.compile(r"<urn:page:\w+:(-?\d+)>")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, page_id long, refers_to long, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


class _Page(NamedTuple):
    page_id: int
    url: str | None
    payload: bytes
    sha1: bytes
    refers_to: int | None


def write_warc(
    pages: DataFrame,
    folder: Location,
    least_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to a new ``folder`` and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``least_revisit_bytes``
    are deduplicated: the page with the largest id becomes a response record and the rest become revisit records.
    Whitespace in URLs is percent-encoded and null URLs are omitted. Only digests are shuffled to find duplicates.
    """
    spark = pages.sparkSession
    run_id = uuid4().hex
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    shards = ShardDirectory(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            gzip_record(*_build_record(_Page(*row), run_id, date), level)
            for row in iter_rows(batches)
        )
        for first_record in records:
            name, stream = shards.create(_SUFFIX)
            n_records = n_bytes = 0
            with stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            yield [name], [n_records], [n_bytes]

    unique_pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", null_to_empty("html")),
        "page_id",
        "html",
    )
    with staging(spark) as stage:
        # Compare payloads by SHA-256, since anyone can publish two pages with colliding SHA-1 hashes.
        candidates = unique_pages.filter(octet_length("html") >= least_revisit_bytes)
        digests = stage(
            candidates.selectExpr("page_id", "unhex(sha2(html, 256)) AS digest")
        )
        originals = digests.groupBy("digest").agg(
            F.max("page_id").alias("refers_to"), count("*").alias("copies")
        )
        revisits = join_aggregate(
            digests, originals.filter("copies > 1"), ["digest"]
        ).filter("page_id <> refers_to")
        pages_with_refs = join_by_id(
            unique_pages,
            stage(revisits.select("page_id", "refers_to")),
            "left",
            "page_id",
        )
        page_rows = pages_with_refs.selectExpr(
            "page_id", "url", "binary(html)", "unhex(sha1(html)) AS sha1", "refers_to"
        )
        return shards.commit(
            map_partitions(
                page_rows, write_partition, "file string, n_records long, n_bytes long"
            )
        )


def _build_record(page: _Page, run_id: str, date: str) -> tuple[dict[str, str], bytes]:
    is_revisit = page.refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{run_id}:{page.page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": format_digest(page.sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if page.url is not None:
        fields["WARC-Target-URI"] = _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page.url
        )
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{run_id}:{page.refers_to}>",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    return fields, encode_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else page.payload
    )


def read_warc(
    spark: SparkSession, folder: Location, with_payloads: bool = True
) -> DataFrame:
    """Read all records from the archives in the folder's manifest, or from all ``*.warc.gz`` files if it has none.

    Each file is streamed and validated by one task. A corrupt record fails the job, reporting its file and offset.
    ``payload_digest`` and ``payload_bytes`` describe the full payload, even for revisit records, which store none.
    ``page_id`` and ``refers_to`` are null for archives written by other tools.
    """
    shards = ShardDirectory(spark, folder)
    input_folder = Folder(spark, folder)
    if input_folder.exists("manifest"):
        files = shards.manifest(spark).select("file")
    else:
        files = literal_frame(
            spark,
            [[name] for name in input_folder.children() if name.endswith(_SUFFIX)],
            "file string",
        )

    def read_file(name: str) -> Iterator[tuple]:
        with shards.open(name) as stream:
            try:
                yield from (
                    (name, *_record_to_row(record, with_payloads))
                    for record in read_records(stream)
                )
            except WarcError as error:
                raise WarcError(f"{name}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(
            (row for [name] in iter_rows(batches) for row in read_file(name)),
            lambda row: len(row[-1] or b""),
        )

    return map_partitions(repartition_per_file(files), read_partition, _RECORD_SCHEMA)


def _record_to_row(record: Record, with_payload: bool) -> tuple:
    fields, (http_headers, payload) = record.fields, record.http()
    id_matches = (
        _RECORD_ID.fullmatch(fields.get(name, ""))
        for name in ("warc-record-id", "warc-refers-to")
    )
    length = (
        http_headers.get("content-length", "")
        if fields.get("warc-type") == "revisit"
        else str(len(payload))
    )
    return (
        record.offset,
        fields.get("warc-type"),
        *(match and int(match[1]) for match in id_matches),
        fields.get("warc-target-uri"),
        fields.get("warc-payload-digest", "").partition(":")[2] or None,
        int(length) if length.isdecimal() else None,
        payload if with_payload else None,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct each page's ``page_id``, ``url`` and ``html``, resolving revisits to their response's payload."""
    responses = records.filter("record_type = 'response'").selectExpr(
        "page_id", "url", "string(payload) AS html"
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "url", "refers_to"
    )
    resolved = join_aggregate(
        revisits,
        responses.selectExpr("page_id AS refers_to", "html").dropna(),
        ["refers_to"],
        "left",
    )
    return responses.unionByName(resolved.drop("refers_to"))
