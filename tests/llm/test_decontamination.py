"""Tests that suffix array search matches exactly the same words as a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from caremill.llm.decontamination import (
    BLOCK_BYTES,
    report_benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from caremill.operators.frames import create_literal_df
from caremill.storage import ScratchSpace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    read_parquet_rows,
    make_rows_with_edge_cases,
    words,
)


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_matches(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(tokens), len(hit_positions), sorted(map(str, matched_ids))


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 400], ids=["one block", "several blocks"]
)
def test_matches_reference_on_injected_items_and_edge_cases(spark, block_bytes):
    rng = random.Random(8)
    words_a, words_b = words(rng, 40), words(rng, 25)
    items = [
        *[(1, " ".join(words_a))] * 2,
        (2, " ".join(words_b)),
        (10, " ".join(words_a[20:] + words_b[:5])),
        *[
            (3, "two words"),
            (4, "la " * 30),
            (5, None),
            (6, "?!"),
            (None, "an item without id"),
            (2, "a second text"),
        ],
    ]
    texts = [
        f"{generate_text(rng, 30)} {', '.join(words_a)}! {generate_text(rng, 30)}",
        " ".join(words_a[:9]),
        " ".join(words_a[9:19]).title(),
        " ".join([*words_b[:12], "gap", *words_b[12:]]),
        *(" ".join(words_b[:5]), " ".join(words_b[5:10]), "two", "words", "la " * 3000),
        f"{generate_text(rng, 50_000)} an item without id; a second text",
    ]
    rows = make_rows_with_edge_cases(texts)
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted({str(match.item_id) for match in row.matches}),
        )
        for row in results
    ]
    assert_same_rows(actual, compute_expected_matches(rows, items))


def test_reports_longest_match_per_item_and_breaks_ties_by_earliest_position(spark):
    items = [(1, "a b c d e f g"), (2, "p q r")]
    result_df = find_contamination(
        documents(spark, [(1, "a b c x c d e f x p q r p q r")]),
        benchmark(spark, items),
        window=3,
    )
    row = result_df.first()
    assert list(map(tuple, row.matches)) == [(1, 4, 2, 4), (2, 9, 0, 3)]
    assert list(map(tuple, row.hit_spans)) == [(0, 3), (4, 8), (9, 15)]


def test_drops_only_contaminated_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, [(1, "the Secret!"), (2, "secrets"), (3, None)]),
        benchmark(spark, [(1, "secret")]),
    )
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,)])
    assert_extra_columns_unchanged(clean_df)


def test_multiple_blocks_materialize_matches_but_not_corpus(
    spark, monkeypatch, as_if_large
):
    original_save = ScratchSpace.save
    saved_counts = []
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda scratch, df: saved_counts.append(df.count())
        or original_save(scratch, df),
    )
    items = [(item_id, f"the secret number {item_id}") for item_id in range(3)]
    clean_rows = [*((doc_id, "harmless") for doc_id in range(50)), (None, None)]
    docs_df = documents(
        spark, [*clean_rows, *items, *items, *((None, text) for _, text in items)]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), block_bytes=20)
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_extra_columns_unchanged(clean_df)
    assert saved_counts == [3, 3, 3]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "text")])
    ).isEmpty()


def test_matches_reference_on_stored_corpus(spark, small_data):
    rows = read_parquet_rows(small_data, "documents", "doc_id", "text")
    items = read_parquet_rows(small_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in compute_expected_matches(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        report_benchmark_contamination(spark, small_data).drop("longest_match"),
        expected,
    )
