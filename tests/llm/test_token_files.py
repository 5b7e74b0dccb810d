"""Tests for token files: round trips, the file format and random access. Some files are deliberately corrupted."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.brute_force import token_ids, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_documents_df,
    generate_text,
    with_redundant_rows,
)
from tests.support import collect_sorted
from tillhouse.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import Encoding

SAMPLE_TEXTS = {seed: generate_text(seed, seed % 70) for seed in range(10, 300, 2)}


@pytest.mark.parametrize("end_id", [1, 70_000], ids=["two bytes", "four bytes"])
def test_round_trip_preserves_token_order_across_files(spark, tmp_path, end_id):
    texts = EDGE_CASE_TEXTS | SAMPLE_TEXTS
    output_dir = tmp_path / "token files 100%"
    encoding = Encoding.load(spark, end_id, tokenizer_path())
    manifest = write_token_files(
        make_documents_df(spark, with_redundant_rows(texts)),
        output_dir,
        encoding,
        500,
        4000,
    )
    (output_dir / "left-by-a-lost-task.tokens.zst").write_bytes(b"half a file")
    ids = token_ids(dict(sorted(texts.items())), end_id)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), ids[doc_id])
        for doc_id, start in zip(ids, starts)
    ]
    assert manifest.count() > 5
    assert [
        (*row, unpack_token_ids(content))
        for *row, content in collect_sorted(read_token_files(spark, output_dir))
    ] == expected

    requested_df = make_documents_df(
        spark, [(doc_id, None) for doc_id in (None, 5, 11, 12, 12, 298, 999)]
    )
    subset = collect_sorted(read_token_files(spark, output_dir, requested_df))
    assert [(*row, unpack_token_ids(content)) for *row, content in subset] == [
        row for row in expected if row[0] in (5, 12, 298)
    ]


def test_file_is_standard_zstd_and_lookup_reads_only_required_frames(spark, tmp_path):
    manifest = write_token_files(
        make_documents_df(spark, SAMPLE_TEXTS),
        tmp_path,
        Encoding.load(spark, 1, tokenizer_path()),
        500,
    )
    [(_, file_name), *_] = collect_sorted(manifest, "first_doc_id", "file")
    content = bytearray((tmp_path / file_name).read_bytes())
    ids = token_ids(SAMPLE_TEXTS, 1)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(content), read_across_frames=True)
        .read()
    )
    assert decompressed.startswith(np.array(ids[10] + ids[12], "<u2").tobytes())

    content[40] ^= 1
    (tmp_path / file_name).write_bytes(content)
    [(token_bytes,)] = collect_sorted(
        read_token_files(spark, tmp_path, make_documents_df(spark, {60: None})), "ids"
    )
    assert unpack_token_ids(token_bytes) == ids[60]
    with pytest.raises(Exception, match="frame 0"):
        read_token_files(spark, tmp_path).collect()


def test_checksum_and_footer_detect_corruption():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream)
    writer.add(b"stored as it is")
    writer.finish()
    content = stream.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(content)).read(7, 2) == b"as"
    with pytest.raises(CorruptFileError, match="checksum"):
        FrameReader(pa.BufferReader(content.replace(b"as", b"so"))).read(0, 1)
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(pa.BufferReader(content[:-1]))
