"""Tests the HMM against brute-force path enumeration, and scores against unigram and forward-algorithm references."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from caremill.llm.hidden_markov import HiddenMarkovChain
from caremill.llm.language_model import (
    expected_counts,
    fit_language_model,
    compute_language_model_scores,
)
from caremill.llm.texts import NON_SPACE
from caremill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    make_texts,
    make_rows_with_edge_cases,
)

END_TOKEN = None
SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0, 0]]
LENGTHS = np.array(list(map(len, SEQUENCES)))
SYMBOLS = np.concatenate(SEQUENCES)


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(3)
    return HiddenMarkovChain(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(chain, sequence):
    def compute_probability(path):
        transitions = chain.transitions[path[:-1], path[1:]]
        emissions = chain.emissions[sequence, path]
        return chain.start[path[0]] * transitions.prod() * emissions.prod()

    return {
        path: compute_probability(path)
        for path in product(range(3), repeat=len(sequence))
    }


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_expected_base_score(counts, text):
    doc_tokens = tokens(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), score


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_likelihoods(LENGTHS, SYMBOLS) == pytest.approx(expected)


def test_expected_counts_across_partitions_match_path_enumeration(spark, chain):
    expected = np.zeros((4 + 1 + 3, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(chain, sequence)
        for path, probability in path_probs.items():
            for cell in [
                *zip(sequence, path),
                (4, path[0]),
                *[(5 + state, next_state) for state, next_state in pairwise(path)],
            ]:
                expected[cell] += probability / sum(path_probs.values())
    segments_df = create_literal_df(
        spark,
        [(np.array(seq, np.uint16).tobytes(),) for seq in SEQUENCES],
        "symbols binary",
    )
    assert expected_counts(chain, segments_df.repartition(3)) == pytest.approx(expected)


def test_scores_match_reference_forward_algorithm_on_edge_cases(spark, as_if_large):
    rng = random.Random(16)
    train_rows = make_rows_with_edge_cases(generate_text(rng, 70) for _ in range(30))
    model = fit_language_model(
        documents(spark, train_rows),
        states=3,
        iterations=2,
        max_words=40,
        segment_tokens=16,
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))

    def encode_text(text):
        return model.vocabulary.encode(make_texts([text]).lower().words(NON_SPACE))[0]

    oov_symbol = encode_text("unseen")[0]
    oov_counts = [
        count
        for token, count in counts.items()
        if token and encode_text(token.decode())[0] == oov_symbol
    ]
    oov_mass = sum(oov_counts) + 0.5 * (len(oov_counts) + 1)

    def compute_expected_score(text):
        state_probs, score = model.chain.start, 0.0
        for token, symbol in zip(tokens(text), encode_text(text)):
            token_prob = (counts[token] + 0.5) / oov_mass if symbol == oov_symbol else 1
            state_probs = state_probs * model.chain.emissions[symbol] * token_prob
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        return score

    rows = make_rows_with_edge_cases(
        [generate_text(rng, 50), "unseen words only", generate_text(rng, 20_000)]
    )
    scored_df = model.score(documents(spark, rows)).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert_same_rows(
        scored_df,
        [
            (
                doc_id,
                *compute_expected_base_score(counts, text),
                compute_expected_score(text),
            )
            for doc_id, text in rows
        ],
    )
    assert model.chain.emissions.sum(axis=0) == pytest.approx(1)
    assert model.chain.transitions.sum(axis=1) == pytest.approx(1)


def test_all_tokens_are_unknown_with_empty_training_data(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0.0,
    ) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).isEmpty()


def test_hmm_outperforms_unigram_baseline_on_stored_corpus(spark, small_data):
    rows = [
        (*row, zlib.crc32(b"%d" % row[0]) % 5 == 1)
        for row in read_parquet_rows(small_data, "documents", "doc_id", "text")
    ]
    counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokens(text)
    )
    scored_df = compute_language_model_scores(spark, small_data)
    assert_same_rows(
        scored_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                doc_id,
                held_out,
                counts.total(),
                *compute_expected_base_score(counts, text),
            )
            for doc_id, text, held_out in rows
        ],
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
