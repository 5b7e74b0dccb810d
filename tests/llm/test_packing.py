"""Tests for token encoding against the reference tokenizer, and for sequence packing."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import token_ids, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_documents_df,
    generate_text,
    with_redundant_rows,
)
from tests.support import collect_sorted
from tillhouse.llm import tokens
from tillhouse.llm.packing import SumOfSquaresPacker, pack, assemble_sequences
from tillhouse.llm.tokens import Encoding

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "'s",
    "'",
    "Σ",
    "İ",
    "A",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_encoding(request, spark):
    return request.param, Encoding.load(spark, 2, tokenizer_path(request.param))


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(named_encoding, texts):
    name, encoding = named_encoding
    encoded = encoding.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == list(
        token_ids(dict(enumerate(texts)), 2, name).values()
    )


def test_unicode_and_punctuation_match_reference_tokenizer(named_encoding):
    name, encoding = named_encoding
    suffixes = [
        "",
        ".",
        "'",
        "'s",
        "?!",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\u0301",
        "=\u0338",
        "7",
        ".a",
    ]
    texts = [
        " ".join(f"{char}{suffix} Ab{char}{suffix} {char}Éx" for suffix in suffixes)
        for char in map(chr, range(0x400))
    ]
    encoded = encoding.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == list(
        token_ids(dict(enumerate(texts)), 2, name).values()
    )


def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoding = Encoding.load(spark, 2, tokenizer_path())
    for text in (generate_text(seed, 300) for seed in range(8)):
        assert (
            encoding.encode(pa.array([text])).values.tolist()
            == token_ids({0: text}, 2)[0]
        )


@given(st.lists(st.integers(1, 10), max_size=80))
@settings(deadline=None, database=None)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 10
        )

    packer = SumOfSquaresPacker(10)
    fill_levels = Counter()
    for length in lengths:
        candidates = [
            fill_levels + Counter({window: length})
            for window in [*fill_levels, "new"]
            if fill_levels[window] + length <= 10
        ]
        [(window, level, _)] = packer.place(length)
        assert level == fill_levels[window] <= 10 - length
        fill_levels[window] += length
        assert sum_of_squares(fill_levels) == min(map(sum_of_squares, candidates))


@given(st.lists(st.integers(1, 100), min_size=1, max_size=3), st.integers(1, 200))
@settings(deadline=None, database=None)
def test_padding_is_bounded_for_poorly_fitting_lengths(lengths, repeats):
    packer = SumOfSquaresPacker(100, most_padding=0.01)
    fill_levels = Counter()
    for length in lengths * repeats:
        for window, level, chunk_length in packer.place(length):
            assert level == fill_levels[window] <= 100 - chunk_length
            fill_levels[window] += chunk_length
    assert (
        fill_levels.total() == sum(lengths) * repeats
        and 100 * (len(fill_levels) - 1) <= 1.01 * fill_levels.total()
    )


def test_packs_every_token_exactly_once_without_gaps(spark):
    texts = (
        EDGE_CASE_TEXTS
        | {seed: generate_text(seed, seed % 50) for seed in range(10, 1500)}
        | {8: "a " * 63, 9: "a " * 64}
    )
    encoding = Encoding.load(spark, 2, tokenizer_path())
    chunks_df = pack(
        make_documents_df(spark, with_redundant_rows(texts)),
        encoding,
        window=64,
        docs_per_stream=600,
    )
    expected = token_ids(texts, 2)
    restored = {}
    sequences = {}
    rows = collect_sorted(
        chunks_df,
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    for doc_id, start, length, doc_tokens, *_, ids in rows:
        restored_ids = restored.setdefault(doc_id, [])
        assert (start, length, doc_tokens) == (
            len(restored_ids),
            len(ids) // 4,
            len(expected[doc_id]),
        )
        restored_ids += unpack_token_ids(ids)
    for sequence_id, offset, ids in sorted(row[4:] for row in rows):
        assert offset == len(sequences.setdefault(sequence_id, []))
        sequences[sequence_id] += unpack_token_ids(ids)
    assert restored == expected and len(rows) < 1.05 * sum(
        -(-len(ids) // 64) for ids in expected.values()
    )
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) > 0.99 * 64 * len(sequences)

    padded = collect_sorted(
        assemble_sequences(chunks_df, pad_id=7, window=64), "sequence_id", "ids"
    )
    assert {seq_id: unpack_token_ids(ids) for seq_id, ids in padded} == {
        seq_id: ids + [7] * (64 - len(ids)) for seq_id, ids in sequences.items()
    }
    assert collect_sorted(
        pack(
            make_documents_df(spark, texts, tasks=5),
            encoding,
            window=64,
            docs_per_stream=600,
        )
    ) == collect_sorted(chunks_df)
