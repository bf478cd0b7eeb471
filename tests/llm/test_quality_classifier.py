"""Tests for the ordinal regression model: gradient, grade ordering and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from caremill.llm.corpus import read_labels
from caremill.llm.fitting import SparseRows, minimize
from caremill.llm.quality_classifier import (
    fit_quality_model,
    labels_to_grades,
    ordinal_loss,
    predict_quality_grades,
)
from caremill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    documents,
    make_rows_with_edge_cases,
    words,
)

# Fraction of words with trailing symbols in the synthetic text for each grade.
NOISE_RATE_BY_GRADE = {1: 0.9, 2: 0.5, 4: 0.2, 5: 0.0}


def generate_noisy_text(rng, grade, num_words=150):
    return " ".join(
        word + "$$$" * (rng.random() < NOISE_RATE_BY_GRADE[grade])
        for word in words(rng, num_words)
    )


def make_ratings_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    grades = list(enumerate([*NOISE_RATE_BY_GRADE] * 60))
    rows = [(doc_id, generate_noisy_text(rng, grade)) for doc_id, grade in grades] + [
        (900, None),
        (None, "no id"),
    ]
    return fit_quality_model(
        documents(spark, rows * 2),
        make_ratings_df(spark, [*grades, (900, 5), (0, None), (None, 1)]),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseRows(
        20, np.repeat(np.arange(20), 2), rng.integers(6, size=40), rng.random(40)
    )
    levels = rng.integers(4, size=20)
    params = rng.normal(size=3 + 6)

    def loss(x):
        return ordinal_loss(features, levels, 3, 0.3, x)

    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-7)
    assert np.abs(loss(minimize(loss, params, 100))[1]).max() < 1e-4


def test_predicts_unevenly_spaced_grades_for_unseen_documents(spark, model):
    rng = random.Random(11)
    predictions = model.grade(
        documents(
            spark,
            [
                (grade, generate_noisy_text(rng, grade))
                for grade in [*NOISE_RATE_BY_GRADE] * 25
            ],
        ),
        4,
    ).toPandas()
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (predictions.expected_grade - predictions.doc_id).abs().mean() < 0.25
    assert (predictions.kept == (predictions.doc_id >= 4)).mean() > 0.95


def test_grades_all_edge_case_rows_and_assigns_lowest_grade_to_blank_text(spark, model):
    rng = random.Random(12)
    rows = make_rows_with_edge_cases(
        [
            generate_noisy_text(rng, 5),
            generate_noisy_text(rng, 1),
            generate_noisy_text(rng, 5, 300_000),
        ]
    )
    predictions = model.grade(documents(spark, rows), 2).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.tail_probability <= 1 <= row.expected_grade <= 5 for row in predictions
    )
    assert {
        (row.expected_grade, row.kept)
        for row in predictions
        if not (row.text or "").strip()
    } == {(1.0, False)}
    selected_df = model.select(documents(spark, rows), 2)
    assert_same_rows(
        selected_df.select("doc_id", "text"),
        [row[:2] for row in predictions if row.kept],
    )
    assert_extra_columns_unchanged(selected_df)


@pytest.mark.parametrize(
    ("rated", "expected"),
    [
        ([], (None, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
        ([(1, 3)], (3.0, 1.0, True)),
    ],
)
def test_fits_with_no_ratings_or_single_grade(spark, rated, expected):
    docs_df = documents(spark, [(1, "some text")])
    predictions_df = fit_quality_model(docs_df, make_ratings_df(spark, rated)).grade(
        docs_df, min_grade=1
    )
    assert_same_rows(
        predictions_df.select("expected_grade", "tail_probability", "kept"), [expected]
    )


def test_empty_input_returns_no_grades(spark):
    empty_df = documents(spark, [])
    assert (
        fit_quality_model(empty_df, make_ratings_df(spark, [(1, 1)]))
        .grade(empty_df, 1)
        .isEmpty()
    )


def test_maps_labels_to_three_grades(spark):
    labels = [(1, 0, 0), (2, 0, 1), (3, 1, 1), (4, 1, 0), (5, 1, None), (6, None, 0)]
    grades_df = labels_to_grades(
        create_literal_df(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    assert_same_rows(grades_df, [(1, 0), (2, 0), (3, 1), (4, 2), (5, 2), (6, None)])


def test_held_out_accuracy_on_stored_corpus(spark, small_data):
    predictions_df = predict_quality_grades(spark, small_data).join(
        read_labels(spark, small_data), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert len(held_out) > 50 and (held_out.kept == held_out.quality).mean() > 0.97
