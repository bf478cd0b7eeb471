"""Tests that diagonal voting matches a brute-force template search. License notices are modified for testing."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caremill.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    TEMPLATES,
    Template,
)
from caremill.llm.licenses import LicenseScanner, align, find_license_mentions
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    make_rows_with_edge_cases,
)
from tests.test_similarity import edits


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_mentions(doc_id, text):
    tokens = split(text)
    patterns = [(split(template.text), template.label) for template in NAME_TEMPLATES]
    matches = [
        (start, label)
        for pattern, label in patterns
        for start in range(len(tokens))
        if tokens[start : start + len(pattern)] == pattern
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@settings(max_examples=150)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=6),
    st.lists(st.integers(0, 2), max_size=9),
)
def test_align_finds_span_with_minimum_edit_distance(pattern, text):
    distance, start, end = align(np.array(pattern), np.array(text, int))
    spans = [text[i:j] for j in range(len(text) + 1) for i in range(j + 1)]
    assert (
        distance
        == edits(pattern, text[start:end])
        == min(edits(pattern, span) for span in spans)
    )


def test_finds_license_names_in_edge_cases(spark, tmp_path):
    texts = [
        "MIT License, mit-license; MIT\nLICENSE",
        "summit license, mit licenses, general public, public license, MITé license",
        "GNU Lesser General Public License",
        f"Apache License {generate_text(random.Random(13), 200_000)} general public license",
        *("ends in mit", "license begins"),
    ]
    rows = make_rows_with_edge_cases(texts)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = find_license_mentions(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in results], [compute_expected_mentions(*row) for row in rows]
    )
    assert {(row.labels, row.score) for row in results} == {
        ("", 0.0),
        ("mit", 1.0),
        ("gpl,lgpl", 1.0),
        ("apache,gpl", 1.0),
    }


def test_each_template_is_its_own_best_match(spark):
    rows = [
        (doc_id, f"before it: {template.text} (after it)")
        for doc_id, template in enumerate(TEMPLATES)
    ]
    for row in LicenseScanner().scan(documents(spark, rows)).collect():
        template = TEMPLATES[row.doc_id]
        expected = (
            2,
            2 + len(split(template.text)),
            row.doc_id,
            template.label,
            1.0,
            True,
        )
        assert [tuple(finding) for finding in row.findings if finding.leads] == [
            expected
        ]


def test_notice_matches_iff_edit_distance_is_within_threshold(spark):
    rng = random.Random(14)
    pattern = [word.decode() for word in split(NOTICE_TEMPLATES[0].text)]
    texts = []
    for _ in range(150):
        text = list(pattern)
        for _ in range(rng.randrange(12)):
            position = rng.randrange(len(text))
            text[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            ["filler"] * rng.randrange(9) + text + ["filler"] * rng.randrange(9)
        )
    texts.append(pattern[14:] + pattern[:14])
    distances = [align(np.array(pattern), np.array(text))[0] for text in texts]
    result_df = LicenseScanner(NOTICE_TEMPLATES[:1]).scan(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    expected = [
        (i, 1 - dist / len(pattern))
        for i, dist in enumerate(distances)
        if dist <= len(pattern) // 5
    ]
    assert 50 < len(expected) < 140
    assert_same_rows(
        result_df.selectExpr("doc_id", "explode(findings.similarity)"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert LicenseScanner().scan(documents(spark, [])).isEmpty()


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="needs words"):
        LicenseScanner([*NAME_TEMPLATES, Template("none", "--")])


def test_matches_reference_on_stored_corpus(spark, small_data):
    expected = [
        compute_expected_mentions(*row)
        for row in read_parquet_rows(small_data, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        find_license_mentions(spark, small_data).drop("labels", "score"), expected
    )
