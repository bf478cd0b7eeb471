"""Tests that suffix array deduplication flags the same bytes as a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from caremill.llm.repeats import (
    RepeatSearch,
    find_repeats,
    remove_repeats,
    report_repeated_passages,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    read_parquet_rows,
    make_rows_with_edge_cases,
)


def compute_expected_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), sum(mask), spans, bytes(
            byte for byte, is_repeat in zip(text, mask) if not is_repeat
        )


def assert_finds_all_repeats(spark, rows, search):
    result_rows = find_repeats(documents(spark, rows), search).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            row.kept_bytes,
        )
        for row in result_rows
    ]
    assert_same_rows(actual, compute_expected_repeats(rows, search.length))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    min_length_repeat, short_repeat, intra_doc_repeat, split_text = (
        rng.randbytes(size).hex() for size in (100, 100, 130, 150)
    )
    texts = [
        *[generate_text(rng, 80) for _ in range(3)],
        *[
            f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
            for _ in range(40)
        ],
        *(
            f"<{min_length_repeat}>",
            f"[{min_length_repeat}]",
            f"<{short_repeat[:199]}>",
            f"[{short_repeat[:199]}]",
        ),
        f"{intra_doc_repeat} and again {intra_doc_repeat}",
        *(
            split_text[:150],
            split_text[150:],
            f"{split_text[:150]}\n{split_text[150:]}",
        ),
        *("x" * 200, "y" * 201, "ab" * 100 + "a", "cd" * 101, "z" * 20_000),
        *(long_text, long_text[100_000:101_000]),
    ]
    return make_rows_with_edge_cases(texts)


@pytest.mark.parametrize(
    "search",
    [RepeatSearch(), RepeatSearch(shard_bytes=1500), RepeatSearch(crowd_bytes=3000)],
    ids=["one shard", "merged shards", "crowded anchors"],
)
def test_finds_injected_repeats_and_handles_edge_cases(
    spark, as_if_large, rows, search
):
    assert_finds_all_repeats(spark, rows, search)


def test_finds_random_repeats_across_many_shards(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, "".join(rng.choices("a\n", k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    assert_finds_all_repeats(spark, rows, RepeatSearch(length=16, shard_bytes=300))


def test_remove_repeats_keeps_valid_utf8_and_drops_emptied_documents(spark):
    shared_text = random.Random(7).randbytes(100).hex()
    # The repeated span includes the first byte of é and of è.
    rows = [
        (1, f"a{shared_text}é!"),
        (2, f"b{shared_text}è?"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    result_df = remove_repeats(documents(spark, rows).withColumn("n_chars", lit(-1)))
    assert_same_rows(
        result_df.select("doc_id", "text", "n_chars"),
        [(1, "a!", 2), (2, "b?", 2), (4, None, -1), (5, "", -1)],
    )
    assert_extra_columns_unchanged(result_df.drop("n_chars"))


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


def test_rejects_zero_window_length():
    with pytest.raises(ValueError, match="length must be positive"):
        RepeatSearch(length=0)


def test_report_matches_reference_on_stored_corpus(spark, small_data):
    reference_rows = compute_expected_repeats(
        read_parquet_rows(small_data, "documents", "doc_id", "text"), 200
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(report_repeated_passages(spark, small_data), expected)
