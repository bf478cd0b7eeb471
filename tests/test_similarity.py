"""Tests that the edit-distance join returns the same pairs as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from caremill.operators import similarity
from caremill.operators.frames import create_literal_df
from caremill.operators.similarity import LONGEST_TEXT_FOR_DELETIONS, find_similar_pairs
from tests.comparing import assert_same_rows


def edits(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def texts():
    """Synthetic names with random typos: very short names, names with a shared first name, and very long names."""
    rng = random.Random(10)

    def random_string(length):
        return "".join(rng.choices("abé😀", k=length))

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + random_string(rng.randrange(2))
                + text[position + rng.randrange(2) :]
            )
        return text

    originals = [random_string(rng.randrange(5)) for _ in range(15)] + [
        f"maria {random_string(7)}" for _ in range(25)
    ]
    originals += [
        random_string(LONGEST_TEXT_FOR_DELETIONS + extra) for extra in (0, 1, 30)
    ]
    return [
        (rng.choice("xxy"), add_typos(text)) for text in originals for _ in range(5)
    ]


@pytest.mark.parametrize(
    "crowd", [1, 6, 10_000], ids=["by deletions", "mixed", "by segments"]
)
def test_similar_pairs_match_brute_force(spark, texts, crowd):
    df = create_literal_df(
        spark,
        [*texts, ("x", None), (None, "a"), (None, "b")],
        "block string, name string",
    )
    candidates = [
        (block, left, right, edits(left, right))
        for (block, left), (right_block, right) in combinations(sorted(set(texts)), 2)
        if block == right_block and abs(len(left) - len(right)) <= 2
    ]
    assert_same_rows(
        find_similar_pairs(df, ["block"], "name", crowd),
        [pair for pair in candidates if pair[-1] <= 2],
    )


def test_long_names_with_shared_segments_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(14)
    original_join = similarity.skew_join
    candidate_counts = []

    def skew_join_spy(*args):
        joined_df = original_join(*args)
        candidate_counts.append(
            joined_df.where("text != other").select("text", "other").distinct().count()
        )
        return joined_df

    monkeypatch.setattr(similarity, "skew_join", skew_join_spy)
    prefix = rng.randbytes(58).hex()
    names = [prefix + rng.randbytes(6).hex() for _ in range(80)]
    df = create_literal_df(
        spark,
        [("x", name) for name in [*names, names[0] + "!"]],
        "block string, name string",
    )
    assert_same_rows(
        find_similar_pairs(df, ["block"], "name"), [("x", names[0], names[0] + "!", 1)]
    )
    assert sum(candidate_counts) < len(names)
