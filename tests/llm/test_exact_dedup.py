"""Tests for the hash index: duplicate groups, the bucket directory and collision chaining."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.brute_force import ascii_lower
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, with_redundant_rows
from tests.support import collect_sorted
from tillhouse.llm import corpus
from tillhouse.llm.exact_dedup import HashIndex, build_index


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )


def assert_buckets_within_capacity(index):
    slots = collect_sorted(index.directory(), "slot", "local_depth", "bucket")
    assert [slot for slot, *_ in slots] == list(range(2**index.depth))
    assert max(depth for _, depth, _ in slots) == index.depth
    keys_by_bucket = defaultdict(set)
    for bucket, key in collect_sorted(index.entries(), "bucket", "key"):
        _, depth, directory_bucket = slots[key >> index.key_bits - index.depth]
        assert (
            bucket == directory_bucket <= key < bucket + 2 ** (index.key_bits - depth)
        )
        keys_by_bucket[bucket].add(key)
    assert max(map(len, keys_by_bucket.values())) <= index.bucket_keys


def test_splits_overflowing_buckets_and_stripes_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", 0)
    texts = EDGE_CASE_TEXTS | {
        doc_id: "Hot" if doc_id % 3 == 0 else f"text {doc_id % 200}"
        for doc_id in range(10, 610)
    }
    index = build_index(
        make_documents_df(spark, with_redundant_rows(texts)),
        tmp_path,
        bucket_keys=12,
        stripe_rows=10,
    )
    assert collect_sorted(index.duplicates()) == expected_groups(texts)
    assert_buckets_within_capacity(index)
    assert collect_sorted(index.directory(), "min(local_depth) < max(local_depth)") == [
        (True,)
    ]


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(spark, tmp_path):
    texts = dict(enumerate(["a", "A", "b", "c", "c", "d", "é", "É", None, ""]))
    build_index(make_documents_df(spark, texts), tmp_path, key_bits=2)
    index = HashIndex.open(spark, tmp_path)
    assert collect_sorted(index.duplicates()) == expected_groups(texts)
    assert collect_sorted(
        index.entries(), "max(link) > 0", "count(DISTINCT key, link)"
    ) == [(True, 7)]
    new_docs = make_documents_df(spark, {20: "C", 21: "e", 22: None})
    assert collect_sorted(index.find(new_docs, make_documents_df(spark, texts))) == [
        (20, 4),
        (22, 9),
    ]


def test_incremental_update_matches_full_build_and_grows_directory(spark, tmp_path):
    initial_texts = {doc_id: f"text {doc_id % 20}" for doc_id in range(100, 140)} | {
        140: None
    }
    new_texts = {
        doc_id: f"TEXT {doc_id % 60 + 10}" for doc_id in [*range(50), *range(170, 185)]
    } | {50: ""}
    build_index(
        make_documents_df(spark, initial_texts),
        tmp_path / "1",
        bucket_keys=8,
        stripe_rows=2,
        key_bits=8,
    )
    index = HashIndex.open(spark, tmp_path / "1")
    batch_df = make_documents_df(
        spark,
        with_redundant_rows(new_texts | {100: initial_texts[100], 101: "text 15"}),
    )
    index.extended(batch_df, make_documents_df(spark, initial_texts), tmp_path / "2")

    extended_index = HashIndex.open(spark, tmp_path / "2")
    assert collect_sorted(extended_index.duplicates()) == expected_groups(
        initial_texts | new_texts
    )
    assert collect_sorted(
        extended_index.entries(), "max(link) > 0", "count(DISTINCT key, link)"
    ) == [(True, 71)]
    assert extended_index.depth > index.depth
    assert_buckets_within_capacity(extended_index)
    assert collect_sorted(index.duplicates()) == expected_groups(initial_texts)


def test_opening_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        HashIndex.open(spark, tmp_path)
