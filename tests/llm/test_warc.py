"""Tests for WARC archives: round trips, revisit records and corruption. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, with_redundant_rows
from tests.support import collect_sorted
from tillhouse.llm.warc import read_warc, restore_pages, write_warc
from tillhouse.llm.warc_records import WarcError, gzip_record, read_records

HTML = (
    EDGE_CASE_TEXTS
    | dict.fromkeys([10, 11, 12], "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")
    | {13: "One"}
)


def make_pages_df(spark):
    url_expr = (
        r"if(doc_id = 1, NULL, 'https://shop.example/a b\r\nWARC-Type: é') AS url"
    )
    return make_documents_df(spark, with_redundant_rows(HTML)).selectExpr(
        "*", "doc_id AS page_id", "text AS html", url_expr
    )


@pytest.mark.parametrize(
    ("least", "revisits"),
    [(0, {-(2**63): -1, 1: 13, 10: 12, 11: 12}), (4, {10: 12, 11: 12})],
)
def test_round_trip_stores_duplicates_as_revisits_of_last_copy(
    spark, tmp_path, least, revisits
):
    manifest = write_warc(
        make_pages_df(spark), tmp_path, least_revisit_bytes=least, file_bytes=700
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"half a file")
    records_df = read_warc(spark, tmp_path)
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(HTML.items())
    }
    assert manifest.count() > 3
    assert collect_sorted(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type = 'revisit'",
        "refers_to",
    ) == [
        (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            page_id in revisits,
            revisits.get(page_id),
        )
        for page_id, payload in payloads.items()
    ]
    url = "https://shop.example/a%20b%0D%0AWARC-Type:%20é"
    expected_pages = [
        (page_id, None if page_id == 1 else url, html.decode())
        for page_id, html in payloads.items()
    ]
    assert collect_sorted(restore_pages(records_df)) == expected_pages


def test_reads_third_party_archive_without_manifest(spark, tmp_path):
    warcinfo = gzip.compress(
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    digest = sha1(b"abc").hexdigest()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 3"
    (tmp_path / "crawl.warc.gz").write_bytes(
        warcinfo + gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode())
    )
    actual = collect_sorted(
        read_warc(spark, tmp_path), "offset", "record_type", "page_id", "payload"
    )
    assert actual == [
        (0, "warcinfo", None, b""),
        (len(warcinfo), "resource", None, b"abc"),
    ]


VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"payload", 1)


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (VALID_RECORD[:-3], "ends inside"),
        (VALID_RECORD[:-8] + bytes(8), "data check"),
        (b"not gzip", "header check"),
        (gzip.compress(b"WARC/1.1"), "does not end"),
        (
            gzip.compress(
                gzip.decompress(VALID_RECORD).replace(b"payload", b"Payload")
            ),
            "block-digest",
        ),
        (
            gzip.compress(
                gzip.decompress(VALID_RECORD).replace(b"Length: 7", b"Length: 6")
            ),
            "Content-Length",
        ),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "Content-Length"),
        (
            gzip_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"payload", 1),
            "payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_raises_with_byte_offset(damaged, complaint):
    records = read_records(io.BytesIO(VALID_RECORD + damaged))
    assert next(records).block == b"payload"
    with pytest.raises(WarcError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"):
        next(records)
