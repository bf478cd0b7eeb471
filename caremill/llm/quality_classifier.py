"""Grade document quality with ordinal regression on hashed text features.

This is a cumulative link model (McCullagh, 1980): one weight vector, shared by all grades, gives each
document a latent score, and ordered thresholds map it to ``P(grade >= g) = sigmoid(score - threshold[g])``.
The model is fitted on a bounded sample of rated documents and applied to the corpus in a single pass.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from caremill.llm.arrays import flag_run_starts, mix64
from caremill.llm.corpus import (
    Columns,
    in_fold,
    apply_text_udf,
    read_documents,
    read_labels,
    sample_training_data,
    with_fields,
)
from caremill.llm.fitting import SparseRows, minimize, sigmoid
from caremill.llm.texts import NON_SPACE, Spans, TextBatch

# Ordinal grades derived from the corpus labels.
JUNK, WELL_FORMED_BUT_TOXIC, GOOD = 0, 1, 2

_FEATURE_BITS = 18
_FITTING_STEPS = 60
# L2 penalty that keeps the thresholds finite when the grades are perfectly separable.
_THRESHOLD_PENALTY = 0.01
# Maps lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; other bytes are unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


def extract_hashed_features(texts: TextBatch) -> SparseRows:
    """Return L2-normalized square-root counts of hashed words, word shapes and shape bigrams."""
    words = texts.words(NON_SPACE)
    word_hashes = Spans(texts.lower(), words.starts, words.ends).hashes
    char_classes = np.frombuffer(texts.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    is_first_word = flag_run_starts(words.owners)
    shapes = (~flag_run_starts(word_hashes) & ~is_first_word).astype(np.int64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[positions]
    shape_bigrams = (np.where(is_first_word, 0, np.roll(shapes, 1)) + 1) << 32 | shapes
    feature_indices = (
        np.concatenate([word_hashes, mix64(shapes), mix64(shape_bigrams)])
        >> 64 - _FEATURE_BITS
    )
    counts = SparseRows.counting(
        len(texts), np.tile(words.owners, 3), feature_indices.view(np.int64)
    )
    return counts.to_unit_length(np.sqrt(counts.values))


@dataclass(frozen=True)
class QualityModel:
    """Fitted ordinal model: the ascending training ``grades``, the ``thresholds`` between them, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

        A document is kept if that probability is at least ``min_probability``. Text that is null or
        has no words gets the lowest training grade and is never kept. A model fitted without ratings
        returns a null expected grade and keeps every document that has words.
        """
        return with_fields(
            documents,
            self._verdicts(documents.sparkSession, min_grade, min_probability),
        )

    def select(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the documents that ``grade`` marks as ``kept``."""
        return documents.where(
            self._verdicts(documents.sparkSession, min_grade, min_probability)["kept"]
        )

    def _verdicts(
        self, spark: SparkSession, min_grade: int, min_probability: float
    ) -> Column:
        predict_batch = partial(self._judge, min_grade, min_probability)
        return apply_text_udf(
            spark,
            predict_batch,
            "expected_grade double, tail_probability double, kept boolean",
        )

    def _judge(
        self, min_grade: int, min_probability: float, texts: TextBatch
    ) -> Columns:
        features = extract_hashed_features(texts)
        has_words = features.row_sums(features.values) > 0
        if not len(self.grades):
            return {
                "expected_grade": [None] * len(texts),
                "tail_probability": has_words * 1.0,
                "kept": has_words,
            }
        scores = np.where(
            has_words,
            features.row_sums(features.values * self.weights[features.columns]),
            -np.inf,
        )
        tail_probs = np.pad(
            sigmoid(scores[:, None] - self.thresholds),
            [(0, 0), (1, 1)],
            constant_values=(1, 0),
        )
        min_grade_probs = tail_probs[:, np.searchsorted(self.grades, min_grade)].copy()
        return {
            "expected_grade": -np.diff(tail_probs) @ self.grades,
            "tail_probability": min_grade_probs,
            "kept": has_words & (min_grade_probs >= min_probability),
        }


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Fit the model to ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    The training sample is capped at ``max_rows`` rated documents and ``max_bytes`` of text. Null ratings
    are ignored, and each document's highest rating is used. ``l2_penalty`` is the regularization strength.
    """
    sample = sample_training_data(
        documents,
        ratings.select("doc_id", col("grade").alias("label")),
        max_rows,
        max_bytes,
    )
    features_col = apply_text_udf(
        documents.sparkSession,
        lambda texts: extract_hashed_features(texts).to_lists(),
        SparseRows.FIELDS,
    )
    train_table = (
        with_fields(sample, features_col)
        .drop("text")
        .where(size("columns") > 0)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(
        SparseRows.from_lists(train_table), train_table["label"].to_numpy(), l2_penalty
    )


def _fit(features: SparseRows, ratings: np.ndarray, l2_penalty: float) -> QualityModel:
    grades, levels = np.unique(ratings, return_inverse=True)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return QualityModel(grades, np.zeros(0), np.zeros(2**_FEATURE_BITS))
    # Use diagonal preconditioning: the loss has far higher curvature for common shapes than for rare words.
    curvatures = np.bincount(features.columns, features.values**2, 2**_FEATURE_BITS) + 1
    scales = np.concatenate(
        [np.ones(num_thresholds), np.sqrt(features.size / curvatures)]
    )

    def preconditioned_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = ordinal_loss(
            features, levels, num_thresholds, l2_penalty, params * scales
        )
        return loss, gradient * scales

    fitted_params = (
        minimize(preconditioned_loss, np.zeros(len(scales)), _FITTING_STEPS) * scales
    )
    return QualityModel(
        grades,
        _params_to_thresholds(fitted_params[:num_thresholds]),
        fitted_params[num_thresholds:],
    )


def _params_to_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to ascending thresholds."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def ordinal_loss(
    features: SparseRows,
    levels: np.ndarray,
    num_thresholds: int,
    l2_penalty: float,
    params: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the mean regularized negative log-likelihood and its gradient at ``params`` (raw thresholds, then weights)."""
    raw_thresholds = params[:num_thresholds]
    weights = params[num_thresholds:]
    bounds = np.concatenate(
        [[-np.inf], _params_to_thresholds(raw_thresholds), [np.inf]]
    )
    scores = features.row_sums(features.values * weights[features.columns])
    # Factor each level's probability into three terms whose logs are numerically stable even for extreme scores.
    lower_logits = bounds[levels] - scores
    upper_logits = scores - bounds[levels + 1]
    gaps = np.diff(bounds)[levels]
    losses = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-gaps))
    )
    gap_terms = np.exp(-gaps) / -np.expm1(-gaps)
    lower_terms = sigmoid(lower_logits) + gap_terms
    upper_terms = sigmoid(upper_logits) + gap_terms

    weight_grad = np.bincount(
        features.columns,
        features.values * (upper_terms - lower_terms)[features.rows],
        len(weights),
    )
    threshold_grad = (
        np.bincount(levels, lower_terms, num_thresholds + 1)[1:]
        - np.bincount(levels, upper_terms, num_thresholds + 1)[:-1]
    )
    raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        [[1], np.exp(raw_thresholds[1:])]
    )
    loss = (
        l2_penalty * weights @ weights
        + _THRESHOLD_PENALTY * raw_thresholds @ raw_thresholds
    ) / 2 + losses.sum()
    gradient = np.concatenate(
        [
            raw_threshold_grad + _THRESHOLD_PENALTY * raw_thresholds,
            weight_grad + l2_penalty * weights,
        ]
    )
    return loss / features.size, gradient / features.size


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map labels to one ``grade``: junk, well-formed but toxic, or good. Null toxicity counts as non-toxic."""
    quality = col("quality")
    grade = when(quality == 0, JUNK).when(
        quality > 0, when(col("toxic") > 0, WELL_FORMED_BUT_TOXIC).otherwise(GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of not being junk, holding out 20% from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(3, 5)
    model = fit_quality_model(
        documents, labels_to_grades(read_labels(spark, data_dir).where(~is_held_out))
    )
    predictions = model.grade(
        documents.select("doc_id", is_held_out.alias("held_out"), "text"),
        WELL_FORMED_BUT_TOXIC,
    )
    return predictions.drop("text")
