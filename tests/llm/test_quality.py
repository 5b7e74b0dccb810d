"""Tests for the quality classifier, using synthetic prose and low-quality text derived from it."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_redundant_rows,
)
from tests.support import collect_sorted
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.quality import dual_coordinate_descent, fit_quality
from tillhouse.operators.frames import literal_frame

NOISE_TRANSFORMS = [
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} |",
    lambda word: f"{word} {word} {word}",
]


def text(seed):
    """Generate a sample text. Seeds divisible by four produce noisy, low-quality text."""
    words = generate_text(seed, 20 + seed % 90).split()
    return " ".join(words if seed % 4 else map(NOISE_TRANSFORMS[seed % 3], words))


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int")


def test_classifies_unseen_documents_by_text_only(spark):
    texts = EDGE_CASE_TEXTS | {seed: text(seed) for seed in range(10, 700)}
    labels = [(seed, int(seed % 4 > 0)) for seed in range(10, 400)] + [
        (None, 1),
        (5, None),
        (12, 1),
        (9999, 0),
    ]
    model = fit_quality(
        make_documents_df(spark, with_redundant_rows(texts)),
        make_labels_df(spark, labels),
        most_examples=300,
    )
    scores = collect_sorted(
        model.score(
            make_documents_df(
                spark, [*texts.items(), (None, text(400)), (400, text(400))]
            )
        )
    )
    scores_by_id = dict(scores)
    assert len(scores) == len(texts) + 2 and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    assert [scores_by_id[seed] >= 0.3 for seed in range(400, 700)] == [
        seed % 4 > 0 for seed in range(400, 700)
    ]
    assert (scores_by_id[None], scores_by_id[-1]) == (
        scores_by_id[400],
        scores_by_id[-(2**63)],
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, score):
    docs = make_documents_df(spark, {1: "a", 2: None})
    assert (
        collect_sorted(
            fit_quality(docs, make_labels_df(spark, known)).score(docs), "score"
        )
        == [(pytest.approx(score),)] * 2
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.where(points @ [1, -2, 0] + rng.normal(size=60) > 0.5, 1, -1)
    features = RaggedArray.of_sizes(np.tile(np.arange(3), 60), [3] * 60)
    weights, bias = dual_coordinate_descent(
        features, features.with_values(points.ravel()), labels, 1.0, 1e-4, 3000
    )

    def loss(params):
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert (
        loss(solution)
        < min(loss(solution + step) for step in rng.normal(scale=0.03, size=(500, 4)))
        + 1e-3
    )
