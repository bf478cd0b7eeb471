"""Tests that the Jaccard join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from caremill.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    documents,
    read_parquet_rows,
    make_rows_with_edge_cases,
    words,
)


def shingles(text, length=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def compute_expected_pairs(sets, threshold_pct=75):
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 100 * min(len(sets[i]), len(sets[j]))
        >= threshold_pct * max(len(sets[i]), len(sets[j]))
        > 0
        and (100 + threshold_pct) * len(sets[i] & sets[j])
        >= threshold_pct * (len(sets[i]) + len(sets[j]))
    ]


def compute_expected_groups(rows, length=5, threshold_pct=75):
    sets = [shingles(text, length) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in compute_expected_pairs(sets, threshold_pct):
        if groups[i] is not groups[j]:
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id, len(group))
        for row, shingle_set, min_id, group in zip(rows, sets, min_ids, groups)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base = words(rng, 120)
    chain_words = words(rng, 400)
    prefix = words(rng, 70)
    long_text = words(rng, 30_000)
    unique_words = [f"w{i}" for i in range(44)]

    def apply_random_edits(text, n_edits):
        positions = rng.sample(range(len(text)), n_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(text)
        ]

    texts = [
        *[apply_random_edits(base, rng.randrange(6)) for _ in range(60)],
        *[chain_words[start : start + 100] for start in range(0, 300, 12)],
        *[prefix + words(rng, rng.randrange(5, 40)) for _ in range(60)],
        # Sharing 30 of 40 shingles exactly meets the threshold; 22 of 30 is just below it.
        *[unique_words[:count] for count in (44, 34, 26)],
        long_text,
        apply_random_edits(long_text, 500),
        [word.upper().replace("É", "é") + "\t" for word in base],
        ["two", "words"],
        ["äöü", "äöü", "😀", "漢字"],
        ["spam"] * 50,
        ["spam"] * 7,
    ]
    return make_rows_with_edge_cases(" ".join(text) for text in texts)


def test_groups_with_hot_shingles_chains_and_edge_cases(spark, as_if_large, rows):
    groups_df = JaccardJoin().groups(documents(spark, rows))
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "group_size"),
        compute_expected_groups(rows),
    )


def test_no_false_negatives_when_most_candidates_fail_verification(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 8))))
        for doc_id in range(400)
    ]
    groups_df = JaccardJoin(shingle_words=1, percent=70, fragments=3).groups(
        documents(spark, rows)
    )
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "group_size"),
        compute_expected_groups(rows, 1, 70),
    )


def test_returns_all_similar_pairs_of_distinct_texts(spark, rows):
    texts = list(dict.fromkeys(text or "" for _, text in rows))
    sets = list(map(shingles, texts))
    expected = [
        (i, j, len(sets[i] & sets[j]), len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in compute_expected_pairs(sets)
    ]
    assert_same_rows(
        JaccardJoin(fragments=1).pairs(documents(spark, enumerate(texts * 2))), expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base = words(random.Random(3), 200)
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, candidates, segments):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates, segments)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = [
        (i, " ".join([*base[: i % 200], f"edit{i}", *base[i % 200 :]]))
        for i in range(1500)
    ]
    assert_same_rows(
        JaccardJoin().groups(documents(spark, rows)).groupBy("component_id").count(),
        [(0, 1500)],
    )
    assert sum(candidate_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(words(random.Random(4), 80))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (7, ""),
        (8, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, text + " more"), (7, ""), (8, None), (None, "alone")],
    )
    assert_extra_columns_unchanged(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_on_stored_corpus(spark, small_data):
    expected = compute_expected_groups(
        read_parquet_rows(small_data, "documents", "doc_id", "text")
    )
    assert_same_rows(find_near_duplicate_groups(spark, small_data), expected)
