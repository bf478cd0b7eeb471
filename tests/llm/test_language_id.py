"""Tests for the byte-level CNN's gradients and its accuracy on unseen texts in synthetic languages."""

import random

import numpy as np
import pytest

from caremill.llm.byte_network import ByteCNN
from caremill.llm.corpus import read_documents
from caremill.llm.language_id import (
    WINDOW_BYTES,
    extract_windows,
    detect_document_languages,
    fit_language_identifier,
)
from caremill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    make_texts,
    make_rows_with_edge_cases,
)

# The first two languages use the same letters, so only letter order distinguishes them.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ka", "lo", "mit"),
    "bb": ("ko", "li", "tam"),
    "cc": ("ша", "ло", "вит"),
}


def labelled(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(17)
    rows = [
        (doc_id, generate_text(rng, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 20)
    ]
    edge_cases = [
        (100, None, "dd"),
        (101, "1234", "dd"),
        (102, "no label", None),
        (None, "no id", "dd"),
        rows[0],
    ]
    return fit_language_identifier(labelled(spark, rows + edge_cases), steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    initial = ByteCNN.initial(3, (1, 3), 2)
    network = ByteCNN(
        tuple(kernel.astype(float) for kernel in initial.filters),
        initial.dense.astype(float),
        np.zeros(3),
    )
    windows = rng.integers(5, size=(6, 9), dtype=np.uint8)
    labels = rng.integers(3, size=6)
    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        direction = rng.normal(size=weights.shape)
        losses = []
        for step in (1e-7, -1e-7):
            weights += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
            )
            weights -= step * direction
        assert (gradient * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-7, abs=1e-6
        )


def test_windows_cover_each_text_without_crossing_document_boundaries():
    windows, doc_indices, letter_counts = extract_windows(
        make_texts(["Ab", "", "12", "x" * WINDOW_BYTES + "yz"])
    )
    expected = [
        b"ab".ljust(WINDOW_BYTES),
        b"x" * WINDOW_BYTES,
        b"yz".rjust(WINDOW_BYTES, b"x"),
    ]
    assert list(map(bytes, windows)) == expected
    assert (doc_indices.tolist(), letter_counts.tolist()) == (
        [0, 3, 3],
        [2, WINDOW_BYTES, WINDOW_BYTES],
    )


def test_classifies_unseen_documents_using_full_text(spark, identifier):
    rng = random.Random(18)
    lang_by_text = {
        generate_text(rng, 12, syllables): lang
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(10)
    }
    lang_by_text[
        f"{generate_text(rng, 5000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(rng, 200_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    ] = "bb"
    predictions = identifier.identify(
        documents(spark, enumerate(lang_by_text))
    ).collect()
    assert all(
        row.lang_pred == lang_by_text[row.text] and 0.5 < row.score <= 1
        for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = make_rows_with_edge_cases(["12 345", "😀 … ½", "漢"])
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    identifier = fit_language_identifier(labelled(spark, rows))
    assert_same_rows(
        identifier.identify(documents(spark, [(1, "text")])).select(
            "lang_pred", "score"
        ),
        [expected],
    )
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_held_out_accuracy_on_stored_corpus(spark, small_data):
    predictions_df = (
        detect_document_languages(spark, small_data)
        .where("held_out")
        .join(read_documents(spark, small_data), "doc_id")
    )
    held_out = predictions_df.select("lang", "lang_pred").toPandas()
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() > 0.98
