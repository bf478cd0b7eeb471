"""Document language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labeled documents. At inference, each text is split into
fixed-length windows, whose class probabilities are averaged, weighted by letter count.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from caremill.llm.arrays import expand_segment_indices
from caremill.llm.byte_network import ByteCNN
from caremill.llm.corpus import (
    Columns,
    in_fold,
    apply_text_udf,
    read_documents,
    sample_training_data,
    with_fields,
)
from caremill.llm.texts import TextBatch, byte_set

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_BYTES = byte_set([*string.ascii_letters.encode(), *range(0x80, 0x100)])


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def extract_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows that contain letters (A-Z lowercased), their text indices and letter byte counts.

    The last window is aligned to the end of its text and may overlap the previous one. Texts shorter
    than a window are padded with spaces.
    """
    text_indices, window_indices = expand_segment_indices(
        -(-texts.sizes // WINDOW_BYTES)
    )
    sizes = texts.sizes[text_indices]
    starts = texts.offsets[text_indices] + np.minimum(
        window_indices * WINDOW_BYTES, np.maximum(sizes - WINDOW_BYTES, 0)
    )
    data = np.frombuffer(texts.data.lower() + bytes(WINDOW_BYTES), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[starts]
    short_rows = np.flatnonzero(sizes < WINDOW_BYTES)
    windows[short_rows] = np.where(
        np.arange(WINDOW_BYTES) < sizes[short_rows, None], windows[short_rows], ord(" ")
    )
    n_letters = (
        np.frombuffer(windows.tobytes().translate(_LETTER_BYTES), bool)
        .reshape(windows.shape)
        .sum(axis=1)
    )
    return windows[n_letters > 0], text_indices[n_letters > 0], n_letters[n_letters > 0]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained ``network`` and its class labels, ``languages``, in ascending order."""

    network: ByteCNN
    languages: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Predictions use only the text, and ties go to the first language. Null texts and texts without
        letters get ``und`` with a score of 0, as do all texts if the model has no languages.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not len(self.languages):
            return with_fields(documents, unknown)
        prediction = apply_text_udf(
            documents.sparkSession, self._predict, "lang_pred string, score double"
        )
        return with_fields(
            documents, when(_has_letter(), prediction).otherwise(unknown)
        )

    def _predict(self, texts: TextBatch) -> Columns:
        windows, text_indices, n_letters = extract_windows(texts)
        class_scores = np.column_stack(
            [
                np.bincount(text_indices, n_letters * probs, len(texts))
                for probs in self.network.probabilities(windows).T
            ]
        )
        return {
            "lang_pred": self.languages[class_scores.argmax(axis=1)],
            "score": class_scores.max(axis=1)
            / np.maximum(class_scores.sum(axis=1), 1e-9),
        }


def fit_language_identifier(
    documents: DataFrame,
    kernel_sizes: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 800,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
) -> LanguageIdentifier:
    """Train a network with ``n_filters`` filters per kernel size to predict ``lang`` from the text.

    The training sample is balanced across languages and capped at ``max_rows`` documents and
    ``max_bytes`` of text. Documents without an id, a language or any letters are ignored. For dozens
    of languages, increase ``n_filters`` and ``steps``.
    """
    valid_documents = documents.where(_has_letter())
    labels = documents.select("doc_id", col("lang").alias("label"))
    sample = (
        sample_training_data(
            valid_documents, labels, max_rows, max_bytes, balanced=True
        )
        .toArrow()
        .sort_by("text")
    )
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = ByteCNN.initial(len(languages), kernel_sizes, n_filters)
    if len(languages) > 1:
        windows, text_indices, _ = extract_windows(TextBatch.of(sample["text"]))
        network.train(windows, class_ids[text_indices], steps)
    return LanguageIdentifier(network, languages)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding a quarter of the corpus out of training."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "text", "lang"
    )
    identifier = fit_language_identifier(documents.where(~col("held_out")))
    return identifier.identify(documents.drop("lang")).drop("text")
