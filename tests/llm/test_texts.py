"""Tests for vectorised text and suffix array operations against pure Python references."""

import os.path
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caremill.llm.arrays import (
    pack_binary,
    eight_byte_view,
    merge_spans,
    split_by_size,
    unpack_binary,
)
from caremill.llm.suffix_arrays import (
    compute_lcp_array,
    search_substrings,
    match_suffixes,
    build_suffix_array,
)
from caremill.llm.texts import ALPHANUMERIC, NON_SPACE, iter_text_batches
from tests.llm.corpora import make_texts

hypothesis_settings = settings(max_examples=150)
texts_strategy = st.lists(
    st.none() | st.text("abAB1 .\n\t\x0b\0\x1fé\xa0😀", max_size=40), max_size=6
)
fragments = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"a" * 70])
repetitive_bytes_strategy = st.lists(fragments, max_size=25).map(b"".join)


@hypothesis_settings
@given(texts_strategy)
def test_word_and_line_splits_match_regex(texts):
    batch = make_texts(texts)
    splits = [
        (batch.words(NON_SPACE), re.compile(r"[^\x20\x09-\x0D]+").findall),
        (batch.words(ALPHANUMERIC), re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+").findall),
        (batch.lines(), re.compile("\n").split),
    ]
    for spans, split in splits:
        expected = [
            (text_index, part.encode())
            for text_index, text in enumerate(texts)
            for part in split(text or "")
        ]
        assert list(zip(spans.owners, spans.to_arrow().to_pylist())) == expected


@hypothesis_settings
@given(texts_strategy)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    seen = set()
    for batch in (texts, texts[::-1]):
        for text_index, position, hash_value in zip(
            *make_texts(batch).words(NON_SPACE).grams(2, whole_if_short=True)
        ):
            seen.add(
                (
                    tuple(batch[text_index].encode().split()[position : position + 2]),
                    hash_value,
                )
            )
    assert (
        len(seen)
        == len({ngram for ngram, _ in seen})
        == len({hash_value for _, hash_value in seen})
    )


def test_batches_keep_texts_intact_and_isolate_oversized_text():
    actual = [
        (row_slice, batch.data)
        for row_slice, batch in iter_text_batches(
            pa.array(["a", None, "long text", "b", "c"]), 4
        )
    ]
    assert actual == [
        (slice(0, 2), b"a\n\n"),
        (slice(2, 3), b"long text\n"),
        (slice(3, 5), b"b\nc\n"),
    ]
    assert not list(split_by_size(np.zeros(0, int), 4))


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([12, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 12])


def test_binary_packing_round_trip():
    sizes, values = unpack_binary(
        pack_binary(np.array([2, 0, 1]), np.array([7, 8, 9], np.uint16)), np.uint16
    )
    assert (sizes.tolist(), values.tolist()) == ([2, 0, 1], [7, 8, 9])


@hypothesis_settings
@given(repetitive_bytes_strategy)
def test_full_depth_suffix_array_matches_sorted_suffixes(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_sorts_shard_too_large_for_packed_keys():
    symbols = np.tile(
        np.random.default_rng(0).integers(0, 200, 1_100_000, dtype=np.uint8), 2
    )
    data = symbols.tobytes()
    suffix_array = build_suffix_array(symbols, 10)
    prefixes = [data[start : start + 10] for start in suffix_array[::7]]
    assert prefixes == sorted(prefixes) and np.array_equal(
        np.sort(suffix_array), np.arange(len(data))
    )


@hypothesis_settings
@given(repetitive_bytes_strategy, st.sampled_from([1, 8, 18, 26, 36, 52, 54, 200]))
def test_lcp_array_matches_reference_at_any_sort_depth(data, depth):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        compute_lcp_array(eight_byte_view(data), suffix_array, depth).tolist()
        == expected
    )


@hypothesis_settings
@given(repetitive_bytes_strategy, st.sampled_from([1, 9, 30]))
def test_binary_search_finds_insertion_point_of_every_substring(data, length):
    substrings = [
        data[start : start + length] for start in range(len(data) - length + 1)
    ]
    sorted_starts = sorted(range(len(substrings) // 2), key=substrings.__getitem__)
    insertion_points, is_found = search_substrings(
        eight_byte_view(data),
        np.array(sorted_starts, int),
        np.arange(len(substrings)),
        length,
    )
    indexed = [substrings[start] for start in sorted_starts]
    assert insertion_points.tolist() == [
        sum(other < substring for other in indexed) for substring in substrings
    ]
    assert is_found.tolist() == [substring in indexed for substring in substrings]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 2), max_size=8)
)
def test_reports_each_suffix_pair_once_with_exact_match_length(text, query):
    symbols = np.array([*text, 3])
    suffix_array = build_suffix_array(symbols, len(query) + 1)
    matches = [
        (start, position, length)
        for length, *ranges in match_suffixes(
            symbols, suffix_array, np.array([*query, -1]), np.arange(len(query))
        )
        for start, low, high in zip(*ranges)
        for position in suffix_array[low:high]
    ]
    assert sorted(matches) == [
        (start, position, len(os.path.commonprefix([query[start:], text[position:]])))
        for start in range(len(query))
        for position in range(len(symbols))
    ]
