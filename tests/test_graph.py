"""Tests for connected components against a set-merging reference, and PageRank against the exact linear solution."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from caremill.analytics.encounters import provider_referral_rank
from caremill.operators.frames import create_literal_df
from caremill.operators.graph import connected_components, page_rank, build_star_edges
from caremill.operators.joins import ROWS_PER_SLICE_SETTING
from caremill.session import session_settings
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.shuffles import run_with_shuffle_metrics


def compute_expected_components(edges):
    components = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if component not in overlapping
        ] + [endpoints.union(*overlapping)]
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def compute_exact_pagerank(nodes, weights, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_connected_components_handles_chain_star_and_random_edges(spark, as_if_large):
    rng = random.Random(9)
    chain_edges = list(pairwise(f"c{i:03}" for i in range(120)))
    star_edges = [("hub", f"h{i}") for i in range(60)]
    random_edges = [
        (f"s{rng.randrange(90)}", f"s{rng.randrange(90)}") for _ in range(40)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:5],
        ("alone", "alone"),
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "a string, b string")
    )
    assert_same_rows(result_df, compute_expected_components(edges))


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], "a string, b string")
    ).isEmpty()


def test_shared_key_produces_star_edges_instead_of_all_pairs(spark):
    rows = [("shared", node) for node in "dcba"] + [
        (None, "x"),
        (None, "y"),
        ("own", "z"),
        ("own", "z"),
        ("own", None),
    ]
    edges_df = build_star_edges(
        create_literal_df(spark, rows, "key string, node string"), "node", ["key"]
    )
    assert_same_rows(edges_df, [("a", "b"), ("a", "c"), ("a", "d")])


def test_page_rank_converges_with_dangling_node_closed_cycle_and_isolated_node(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("c", "end"): 2,
        ("b", "x"): 1,
        ("x", "y"): 1,
        ("y", "x"): 5,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()] + [
        ("lone", "lone", 0)
    ]
    scores_df = page_rank(
        create_literal_df(spark, edges, "source string, target string, weight bigint"),
        damping=0.5,
    )
    expected = compute_exact_pagerank(
        ["a", "b", "c", "end", "x", "y", "lone"], weights, damping=0.5
    )
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "rows_per_slice", ["100000", "100"], ids=["no hot node", "hot nodes"]
)
def test_page_rank_iterations_do_not_reshuffle_edges(spark, rows_per_slice):
    weights = {
        (f"n{a}", f"n{b}"): 1 + a * b % 5 for a in range(120) for b in range(a)
    } | {("n0", "n1"): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_literal_df(
        spark, rows, "source string, target string, weight bigint"
    )

    def run_page_rank(tolerance):
        with session_settings(spark, {ROWS_PER_SLICE_SETTING: rows_per_slice}):
            scores_df, shuffle_row_counts = run_with_shuffle_metrics(
                spark, lambda: page_rank(edges_df, 0.25, tolerance)
            )
        return dict(scores_df.collect()), sum(
            count >= len(weights) for count in shuffle_row_counts
        )

    (early_scores, early_shuffles), (converged_scores, converged_shuffles) = (
        run_page_rank(1),
        run_page_rank(1e-9),
    )
    expected = pytest.approx(
        compute_exact_pagerank([f"n{a}" for a in range(120)], weights, damping=0.25),
        abs=1e-9,
    )
    assert early_scores != expected and converged_scores == expected
    assert converged_shuffles == early_shuffles


def test_providers_are_ranked_by_patient_referrals(spark, awkward_data, as_if_large):
    encounters = sorted(
        encounter
        for encounter in fetch_sql_rows(
            awkward_data,
            "SELECT DISTINCT lower(patient), start, provider FROM encounters",
        )
        if None not in encounter
    )
    referral_counts = Counter(
        (provider, next_provider)
        for (patient, _, provider), (next_patient, _, next_provider) in pairwise(
            encounters
        )
        if patient == next_patient and provider != next_provider
    )
    scores = compute_exact_pagerank(
        sorted({provider for *_, provider in encounters}), referral_counts
    )

    def count_referrals(provider, endpoint_index):
        return sum(
            count
            for edge, count in referral_counts.items()
            if edge[endpoint_index] == provider
        )

    expected = [
        (
            provider,
            count_referrals(provider, 1),
            count_referrals(provider, 0),
            float(score),
        )
        for provider, score in scores.items()
    ]
    assert_same_rows(provider_referral_rank(spark, awkward_data), expected)


def test_provider_ranking_is_empty_without_encounters(spark, empty_data):
    assert provider_referral_rank(spark, empty_data).isEmpty()
