"""Tests that token IDs match the reference tokenizer and that sequence packing is lossless."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caremill.llm.packing import (
    TOKENIZER_FILE,
    best_two_fit,
    pack_sequences,
    plan_corpus_packing,
    build_packing_plan,
    assign_sequences,
)
from caremill.llm.tokens import TextEncoder
from caremill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    make_texts,
    make_rows_with_edge_cases,
)

FRAGMENTS = [
    *"aZ9.,'\" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\0İΣ😀",
    "'s",
    "word",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def compute_expected_chunks(rows, capacity):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity].tobytes()


def count_gapless_sequences(assignments, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(assignments, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "cache_bytes"),
    [(TOKENIZER_FILE, 1 << 20), (TOKENIZER_FILE, 200), ("byte_bpe_50k.json", 0)],
)
def test_token_ids_match_reference_tokenizer(name, cache_bytes):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TextEncoder(read_tokenizer_definition(name), cache_bytes)

    @settings(max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4
        )
    )
    def assert_token_ids_match(texts):
        counts, ids = encoder.encode(make_texts(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
            expected, []
        )

    assert_token_ids_match()


def test_best_two_fit_swaps_shortest_chunk_for_pair_to_avoid_extra_bin():
    assert best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10) == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_packs_each_length_once_and_leaves_no_mergeable_bins(lengths):
    bins = best_two_fit(np.array(lengths, int), 20)
    bin_totals = sorted(map(sum, bins))
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        total <= 20 for total in bin_totals
    )
    assert len(bin_totals) < 2 or bin_totals[0] + bin_totals[1] > 20


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit(np.array([11]), 10)


def test_sequence_ids_are_unique_across_groups_when_chunks_share_doc_id(spark):
    rng = random.Random(19)
    rows = [(None, rng.randint(1, 100)) for _ in range(3000)]
    assignments = assign_sequences(
        create_literal_df(spark, rows, "doc_id bigint, length bigint"),
        100,
        group_pieces=800,
    ).collect()
    assert_same_rows([row[:2] for row in assignments], rows)
    assert (
        count_gapless_sequences(assignments, 100)
        < 1.04 * sum(length for _, length in rows) / 100
    )


def test_preserves_extra_columns_without_broadcast_join(spark, as_if_large):
    rows = [(length, length, None, b"x" * length) for length in [*range(1, 11)] * 30]
    chunks_df = create_literal_df(
        spark, rows, "length bigint, number int, group string, _number binary"
    )
    assignments = assign_sequences(chunks_df, 10, group_pieces=100).collect()
    assert_same_rows([row[:4] for row in assignments], rows)
    assert (
        count_gapless_sequences(assignments, 10)
        < 1.1 * sum(row[0] for row in rows) / 10
    )


def test_packing_round_trips_all_tokens_of_edge_case_rows(spark):
    rng = random.Random(20)
    rows = make_rows_with_edge_cases(
        [
            *[generate_text(rng, rng.randrange(60)) for _ in range(40)],
            "a " * 63,
            "a " * 64,
            generate_text(rng, 20_000),
        ]
    )
    unpacked = []
    for sequence in pack_sequences(documents(spark, rows), capacity=64).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    assert_same_rows(
        unpacked,
        [(doc_id, ids) for doc_id, _, ids in compute_expected_chunks(rows, 64)],
    )


def test_empty_input_returns_empty_packing_plan(spark):
    assert build_packing_plan(documents(spark, [])).isEmpty()


def test_packs_stored_corpus_into_minimum_number_of_sequences(spark, small_data):
    chunks = compute_expected_chunks(
        read_parquet_rows(small_data, "documents", "doc_id", "text"), 2048
    )
    assignments = plan_corpus_packing(spark, small_data).collect()
    expected = [
        (doc_id, start // 2048, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in chunks
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    assert count_gapless_sequences(assignments, 2048) == math.ceil(
        sum(row.length for row in assignments) / 2048
    )
