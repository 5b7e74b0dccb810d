"""Tests for leaf block parsing, the conditional random field (CRF) and content extraction, using synthetic pages."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.samples import make_documents_df, generate_text
from tests.support import collect_sorted
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.crf import SequenceBatch, Crf
from tillhouse.llm.html_blocks import parse_leaf_blocks
from tillhouse.llm.html_extraction import (
    extract_page_features,
    fit_extractor,
    label_blocks,
)
from tillhouse.operators.frames import literal_frame

BLOCK_CASES = {
    "": [],
    "bare &amp;amp; 1 < 2": ["bare &amp; 1 < 2"],
    "<P>a<B>b</b> \n c<br>d<p>e&#233;&nbsp;&lt;i&gt;</P>f": ["ab c d", "eé <i>", "f"],
    '<title>t</title><script>"</p>"</script><style>p{}</STYLE >a<!-- <p> -->b<svg/>c': [
        "abc"
    ],
    "<div title='a>b' x=it's>a</span></section>b<img alt=\">\"><ul><li>c<li>d": [
        "a",
        "b",
        "c",
        "d",
    ],
    "<p>a<script>never closed <p>b": ["a"],
    "<p>a<a href='cut": ["a"],
}


@pytest.mark.parametrize("html", BLOCK_CASES)
def test_blocks_contain_visible_text(html):
    assert [block.text for block in parse_leaf_blocks(html)[0]] == BLOCK_CASES[html]


@pytest.mark.parametrize(
    "piece", ["<div>x", "<", "<a b='", "<!--", "<script ", "</p>", "&#" + "9" * 50]
)
def test_pathological_markup_does_not_overflow_stack_or_hang(piece):
    assert extract_page_features(f"<p>text &#{'1' * 5000};</p>" + piece * 30_000)[0][
        0
    ].startswith("text")


def test_menu_entry_sharing_a_word_with_article_is_labelled_boilerplate():
    assert label_blocks(
        ["The", "The end", "is near", "is near", "is"], "The end\nis near"
    ) == [0, 1, 1, 0, 0]


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    sizes = [4, 0, 1, 6]
    steps = RaggedArray.of_sizes(rng.integers(2, size=11), sizes)
    batch = SequenceBatch(
        RaggedArray.of_sizes(rng.integers(5, size=22), [2] * 11), steps
    )
    labels = rng.integers(2, size=11)
    features = list(batch.features)
    sequences = list(RaggedArray.of_sizes(np.arange(11), sizes))

    def make_crf(parameters):
        return Crf(parameters[:5], parameters[5:].reshape(2, 2, 2))

    def score_paths(crf, sequence):
        return {
            path: sum(
                label * crf.weights[features[item]].sum()
                for item, label in zip(sequence, path)
            )
            + sum(
                crf.transitions[batch.steps.values[item], *transition]
                for item, transition in zip(sequence[1:], pairwise(path))
            )
            for path in product((0, 1), repeat=len(sequence))
        }

    def log_likelihood(parameters):
        scored = [
            (score_paths(make_crf(parameters), sequence), tuple(labels[sequence]))
            for sequence in sequences
        ]
        return sum(
            scores[true_path] - np.logaddexp.reduce(list(scores.values()), dtype=float)
            for scores, true_path in scored
        )

    parameters = rng.normal(size=13)
    best_paths = [
        max(scores, key=scores.get)
        for scores in (
            score_paths(make_crf(parameters), sequence) for sequence in sequences
        )
    ]
    assert tuple(make_crf(parameters).viterbi(batch)) == sum(best_paths, ())
    numerical_gradient = [
        (log_likelihood(parameters + step) - log_likelihood(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(13)
    ]
    assert make_crf(parameters).gradient(batch, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def page(seed, paragraphs=None):
    rng = Random(seed)
    texts = [
        generate_text(seed * 100 + n, rng.randint(1, 60)) + "."
        for n in range(paragraphs or rng.randint(1, 6))
    ]
    boilerplate = [
        f"<nav><a href=/>{generate_text(seed + 1, 2)}</a></nav>",
        f"<aside><p>{generate_text(seed + 2, 50)}.</aside>",
        f"<div id={rng.choice(['comments', 'cookieBar', 'ad-top'])}><p>{generate_text(seed + 3, 70)}.</div>",
        f"<footer>{generate_text(seed + 4, 9)}</footer>",
    ]
    rng.shuffle(boilerplate)
    article = f"<article>{''.join(f'<p>{text}' for text in texts)}{boilerplate.pop()}</article>"
    return "".join(rng.sample([article, *boilerplate], 4)), " ".join(texts)


def test_extracts_full_articles_from_unseen_pages(spark):
    train_df = literal_frame(
        spark,
        [*map(page, range(60)), page(0), (None, None)],
        "html string, main_text string",
    )
    unseen_rows = [(seed, *page(seed)) for seed in range(100, 160)] + [
        (200, *page(200, paragraphs=3000))
    ]
    rows = [
        (None, None, ""),
        (1, "", ""),
        (1, "", ""),
        (2, "<nav><a href=/>only a menu</a></nav>", ""),
        *unseen_rows,
    ]
    pages_df = make_documents_df(spark, [row[:2] for row in rows]).selectExpr(
        "*", "doc_id page_id", "text html", "NULL url"
    )
    assert collect_sorted(fit_extractor(train_df).extract(pages_df)) == [
        (page_id, None, text) for page_id, _, text in rows
    ]
    assert collect_sorted(
        fit_extractor(train_df.limit(0)).extract(pages_df), "max(text)"
    ) == [("",)]
    assert fit_extractor(train_df).extract(pages_df.limit(0)).isEmpty()
