"""Tests that word and n-gram hashes preserve equality, and that batch slicing drops no rows."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import make_documents_df
from tests.support import collect_sorted
from tillhouse.llm.tasks import SLICE_BYTES, map_batches
from tillhouse.llm.words import ALPHANUMERIC, hash_words, shingle_sets

TEXT_FRAGMENTS = [
    "a",
    "A",
    "abcdefgh",
    "abcdefg",
    "é",
    "É",
    " ",
    " ",
    "\n",
    "\v",
    "\0",
    "\x1f",
    "\u00a0",
    "-",
    "_",
    "7",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["cut off", *texts], pa.string())[1:], ALPHANUMERIC)
    words = [brute_force.alphanumeric_words(text) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlaps_match_brute_force(texts, n):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.large_string()), n)
    ]
    reference = [brute_force.shingles(text, n) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_map_batches_bounds_slice_size_and_processes_every_row(spark):
    docs = make_documents_df(spark, dict.fromkeys(range(7), "x"), tasks=1)
    long_docs = docs.selectExpr("doc_id", f"repeat(text, {SLICE_BYTES // 2}) AS text")
    batch_sizes_df = map_batches(
        long_docs,
        lambda batch: (batch["doc_id"], [len(batch)] * len(batch)),
        "doc_id long, company int",
    )
    assert collect_sorted(
        batch_sizes_df, "count(DISTINCT doc_id)", "count(*)", "max(company)"
    ) == [(7, 7, 2)]
