"""A quality classifier: a linear SVM over n-gram indicators scaled by naive Bayes ratios (Wang and Manning, 2012).

Features are n-grams of words and of *word shapes*, such as ``Aaaa,`` or ``00%``. Shapes distinguish prose from
listings, all-caps text and keyword stuffing in any language, even when every word is out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tillhouse.llm.arrays import RaggedArray, run_start_mask, concat_ranges
from tillhouse.llm.corpus import prepare_texts, join_by_id
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.words import NON_SPACE, hash_ngrams, hash_words
from tillhouse.sources.scratch import staging

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_CALIBRATION_FOLDS = 3

# Translation table that preserves punctuation and maps other bytes to their character class.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    f"{ascii_lowercase}{ascii_uppercase}{digits}\t\n\v\f\r".encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * 5 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram. ``slope`` and ``shift`` calibrate margins to probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return (
            np.array(
                [
                    self.weights.take(idx) @ _feature_vector(idx, self.ratios)
                    for idx in features
                ],
                float,
            )
            + self.bias
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of good quality based only on its full text.

        A text without words has no n-grams, so its score is determined by the bias.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            margins = broadcast_model.value.margins(ngram_features(batch["text"]))
            return batch["doc_id"], _sigmoid(
                broadcast_model.value.slope * margins + broadcast_model.value.shift
            )

        return map_batches(
            docs.select(col("doc_id").cast("long"), "text"),
            score_batch,
            "doc_id long, score double",
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    most_examples: int = 10_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on the documents with a ``quality`` of 0 or 1 in ``labels``. Conflicting labels resolve to 0.

    The training set is sampled by id hash and limited to ``most_examples`` full texts and ``max_bytes`` in total.
    Texts larger than ``max_bytes // 16`` are excluded. If either class has no examples, the model gives every text
    the same score: the smoothed fraction of positive examples.
    """
    texts = prepare_texts(docs)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(min(quality)) AS label"))
    )
    doc_sizes = texts.selectExpr("doc_id", "octet_length(text) AS bytes").filter(
        col("bytes") <= max_bytes // 16
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    candidates = (
        doc_sizes.join(valid_labels, "doc_id").orderBy(*hash_order).limit(most_examples)
    )
    sampled = candidates.withColumn(
        "total", F.sum("bytes").over(Window.orderBy(*hash_order))
    ).filter(col("total") <= max_bytes)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], batch["label"], ngram_features(batch["text"]).to_arrow()

    with staging(docs.sparkSession) as stage:
        examples = join_by_id(texts, stage(sampled.select("doc_id", "label")), "inner")
        train_table = map_batches(
            examples, extract_features, "doc_id long, label int, features array<int>"
        ).toArrow()
    # Use zero-copy views of the Arrow chunks so the sample is held in memory only once.
    rows = [
        row
        for chunk in train_table["features"].chunks
        for row in RaggedArray.from_arrow(chunk)
    ]
    order = np.argsort(train_table["doc_id"].to_numpy())
    return _fit_calibrated(
        [rows[i] for i in order], train_table["label"].to_numpy()[order] == 1, cost
    )


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct hashed n-grams: word 1-2 grams and word shape 1-3 grams."""
    words, shapes = hash_words(texts, NON_SPACE), hash_words(texts, _CHAR_SHAPE_TABLE)
    repeats_previous_word = ~run_start_mask(words.values)
    repeats_previous_word[words.bounds[:-1][words.sizes > 0]] = False
    shapes = shapes.with_values(shapes.values + repeats_previous_word)
    ngram_groups = [
        *(hash_ngrams(words, n) for n in (1, 2)),
        *(hash_ngrams(shapes, n) for n in (1, 2, 3)),
    ]

    sizes = sum(ngrams.sizes for ngrams in ngram_groups)
    features = RaggedArray.of_sizes(np.empty(sizes.sum(), np.int32), sizes)
    write_offsets = features.bounds[:-1].copy()
    for ngrams in ngram_groups:
        features.values[concat_ranges(write_offsets, ngrams.sizes)] = (
            ngrams.values >> np.uint64(64 - _FEATURE_BITS)
        )
        write_offsets += ngrams.sizes
    return features.distinct()


def log_count_ratios(
    features: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each n-gram's frequency in positive examples to its frequency in negative ones.

    Smoothing is proportional to class size, so an n-gram absent from both classes has a log ratio of zero.
    """
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for idx, positive in zip(features, is_positive):
        counts[0 if positive else 1][idx] += 1
    totals = [max(1, count.sum()) for count in counts]
    frequencies = [
        count / total + 1 / min(totals) for count, total in zip(counts, totals)
    ]
    return np.log(frequencies[0] / frequencies[1]).astype(np.float32)


def dual_coordinate_descent(
    features: Iterable[np.ndarray],
    vectors: Iterable[np.ndarray],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised hinge loss (Hsieh et al., ICML 2008).

    Each step solves for one example's dual variable. Stops early when no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(signs)
    examples = [
        (idx, x, sign, float(x @ x) + 1)
        for idx, x, sign in zip(features, vectors, signs.tolist())
    ]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            idx, x, sign, squared_norm = examples[i]
            gradient = sign * (float(weights.take(idx) @ x) + bias) - 1
            step = min(max(duals[i] - gradient / squared_norm, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[idx] += step * sign * x
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _feature_vector(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale a text's indicators by their ratios, then L2-normalise so long texts do not outweigh short ones."""
    scaled = ratios.take(features)
    return scaled / max(np.linalg.norm(scaled), 1e-6)


def _fit_svm(
    features: Sequence[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(features, is_positive)
    vectors = (_feature_vector(idx, ratios) for idx in features)
    return QualityModel(
        ratios, *dual_coordinate_descent(features, vectors, 2 * is_positive - 1, cost)
    )


def _fit_calibrated(
    features: Sequence[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    """Fit the SVM and calibrate it with Platt scaling on out-of-fold margins."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, bias=np.log((n_positive + 1) / (n_negative + 1))
        )
    model = _fit_svm(features, is_positive, cost)
    if min(n_positive, n_negative) < _CALIBRATION_FOLDS:
        return model

    fold_ids = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _CALIBRATION_FOLDS
    )
    margins = np.zeros(len(is_positive))
    for fold in range(_CALIBRATION_FOLDS):
        train = fold_ids != fold
        margins[~train] = _fit_svm(
            list(compress(features, train)), is_positive[train], cost
        ).margins(compress(features, ~train))
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_sigmoid(margins, targets)
    )


def _fit_sigmoid(
    margins: np.ndarray, targets: np.ndarray, n_iterations: int = 2000
) -> np.ndarray:
    """Fit a logistic regression, replacing the Hessian with its upper bound so that updates cannot overshoot."""
    inputs = np.stack([margins, np.ones_like(margins)])
    update_matrix = np.linalg.pinv(inputs @ inputs.T / 4) @ inputs
    coefficients = np.zeros(2)
    for _ in range(n_iterations):
        coefficients += update_matrix @ (targets - _sigmoid(coefficients @ inputs))
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
