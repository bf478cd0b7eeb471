"""Tests for block-max search against brute force, and k-NN scoring of held-out documents. Toxic words are made up."""

import random

import numpy as np
import pytest

from caremill.llm import block_max
from caremill.llm.block_max import BlockMaxIndex, round_weights
from caremill.llm.corpus import read_labels
from caremill.llm.fitting import SparseRows
from caremill.llm.toxicity import fit_toxicity_model, compute_toxicity_scores
from caremill.operators.frames import create_literal_df
from tests.llm.corpora import documents, generate_text, make_rows_with_edge_cases

TOXIC_WORDS = ("grobnak", "zwibble", "quonk")


def to_normalized_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, columns, matrix[rows, columns]).to_unit_length(
        matrix[rows, columns]
    )


def dense(vectors, num_terms):
    matrix = np.zeros((vectors.size, num_terms))
    matrix[vectors.rows, vectors.columns] = round_weights(vectors.values)
    return matrix


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize("block_size", [1, 7, 1000])
@pytest.mark.parametrize("density", [0.03, 0.4])
def test_nearest_neighbours_match_brute_force_including_ties(
    monkeypatch, block_size, density
):
    monkeypatch.setattr(block_max, "_BATCH_WORK", 5000)
    rng = np.random.default_rng(1)
    examples, queries = (
        to_normalized_sparse_rows(
            rng.integers(1, 3, (size, 30)) * (rng.random((size, 30)) < density)
        )
        for size in (400, 90)
    )
    similarities = dense(queries, 30) @ dense(examples, 30).T
    expected = [
        (query_index, example_index, row[example_index])
        for query_index, row in enumerate(similarities)
        for example_index in np.argsort(-row, kind="stable")[:5]
        if row[example_index] > 0
    ]
    assert (
        list(zip(*BlockMaxIndex(examples, 30, block_size).nearest(queries, 5)[1:]))
        == expected
    )


def test_search_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    original_score = BlockMaxIndex._score
    scored_block_counts = []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_block_counts.append(len(args[1])) or original_score(*args),
    )
    examples, queries = (
        to_normalized_sparse_rows(
            np.eye(20)[rng.integers(20, size=size)] + rng.random((size, 20)) / 20
        )
        for size in (6400, 50)
    )
    BlockMaxIndex(examples, 20, block_size=64).nearest(queries, 5)
    assert sum(scored_block_counts) < 0.25 * 50 * 100


def test_toxic_text_scores_high_with_evidence_and_edge_cases_score_low(spark):
    rng = random.Random(15)
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    examples = [
        (doc_id, f"{generate_text(rng, 60)} {rng.choice(TOXIC_WORDS) * toxic}")
        for doc_id, toxic in label_rows
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (900, 0)]
    model = fit_toxicity_model(
        documents(spark, [*examples, *examples[:9], (900, None)]),
        labels(spark, label_rows + edge_case_labels),
    )

    rows = make_rows_with_edge_cases(
        [
            generate_text(rng, 200_000) + " QUONK, zwibble, grobnak!" * 1000,
            "You grobnak.",
            generate_text(rng, 80),
        ]
    )
    scored = model.score(documents(spark, rows)).collect()
    assert len(scored) == len(rows)
    for row in scored:
        if row.text in (rows[0][1], rows[1][1]):
            similarities = [neighbour.cosine for neighbour in row.evidence]
            assert (
                0.9 < row.score <= 1
                and len(similarities) == 5
                and similarities == sorted(similarities, reverse=True)
            )
            assert all(
                neighbour.toxic and neighbour.doc_id % 4 == 0
                for neighbour in row.evidence
            )
        else:
            assert 0 <= row.score < 0.1


def test_empty_training_set_yields_constant_score(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [(1, "quonk")])).first().score == pytest.approx(
        0.1
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_held_out_precision_recall_and_calibration_on_stored_corpus(spark, larger_data):
    # Exclude low-quality documents: they keep their toxic label even when noise has replaced every toxic word.
    high_quality_df = read_labels(spark, larger_data).where("quality = 1")
    scored = (
        compute_toxicity_scores(spark, larger_data)
        .where("held_out")
        .join(high_quality_df, "doc_id")
        .toPandas()
    )
    true_positives = (scored.predicted & scored.toxic).sum()
    assert (
        true_positives / scored.toxic.sum() > 0.95
        and true_positives / scored.predicted.sum() > 0.95
    )
    assert (
        abs(scored.score.mean() - scored.toxic.mean()) < 0.01
        and ((scored.score - scored.toxic) ** 2).mean() < 0.01
    )
