"""Tests that results are unaffected by partitioning or by retries of tasks that fail after producing output."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

import pytest
from pyspark import TaskContext

from tests.llm import brute_force
from tests.llm.samples import make_documents_df, apply_random_edits, generate_text
from tests.support import collect_sorted
from tillhouse.llm import tasks
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.packing import pack
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import Encoding
from tillhouse.llm.warc import read_warc, restore_pages, write_warc
from tillhouse.operators.frames import literal_frame

TEXTS = {
    seed: apply_random_edits(generate_text(seed % 20, 80), seed, seed % 3)
    for seed in range(60)
}


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path_factory):
    """Yield a function that makes every later Python task fail once, after emitting its rows and writing its files."""
    failure_marker_dir = tmp_path_factory.mktemp("losses")

    def fail_once():
        if not TaskContext.get().attemptNumber():
            (failure_marker_dir / uuid4().hex).touch()
            raise OSError("the executor is lost")

    yield partial(monkeypatch.setattr, tasks, "release_memory", fail_once)
    assert any(failure_marker_dir.iterdir())


@pytest.fixture
def encoding(spark):
    return Encoding.load(spark, 1, brute_force.tokenizer_path())


def test_ignores_warc_files_from_failed_attempts(spark, tmp_path, lose_first_attempts):
    lose_first_attempts()
    pages_df = make_documents_df(spark, TEXTS).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    assert write_warc(pages_df, tmp_path).count() < len(
        list(tmp_path.glob("*.warc.gz"))
    )
    assert collect_sorted(
        restore_pages(read_warc(spark, tmp_path)), "page_id", "html"
    ) == sorted(TEXTS.items())


def test_token_files_from_failed_attempts_do_not_shift_offsets(
    spark, tmp_path, encoding, lose_first_attempts
):
    write_token_files(make_documents_df(spark, TEXTS), tmp_path / "calm", encoding)
    expected = collect_sorted(read_token_files(spark, tmp_path / "calm"))
    lose_first_attempts()
    manifest = write_token_files(
        make_documents_df(spark, TEXTS), tmp_path / "rough", encoding
    )
    assert manifest.count() < len(list(tmp_path.glob("rough/*.zst")))
    assert collect_sorted(read_token_files(spark, tmp_path / "rough")) == expected


def test_packing_is_unchanged_when_streams_share_retried_tasks(
    spark, monkeypatch, encoding, lose_first_attempts
):
    run_packing = partial(
        pack, make_documents_df(spark, TEXTS), encoding, window=512, docs_per_stream=12
    )
    expected = collect_sorted(run_packing())
    lose_first_attempts()
    monkeypatch.setattr(tasks, "MOST_TASKS", 2)
    assert run_packing().rdd.getNumPartitions() == 2
    assert collect_sorted(run_packing()) == expected


def test_jaccard_join_keeps_all_edges_when_partitions_share_retried_tasks(
    spark, monkeypatch, lose_first_attempts
):
    lose_first_attempts()
    monkeypatch.setattr(tasks, "MOST_TASKS", 2)
    components_df = JaccardJoin(ngrams_per_task=300).classes(
        make_documents_df(spark, TEXTS)
    )
    assert dict(
        collect_sorted(components_df, "doc_id", "component_id")
    ) == brute_force.components(TEXTS, brute_force.similar_pairs(TEXTS))


def test_retried_tasks_report_each_benchmark_match_once(spark, lose_first_attempts):
    lose_first_attempts()
    benchmark_df = literal_frame(
        spark, [(0, generate_text(7, 80))], "item_id long, text string"
    )
    assert collect_sorted(
        Decontaminator().matches(make_documents_df(spark, TEXTS), benchmark_df),
        "doc_id",
    ) == [(7,), (27,), (47,)]
