"""Tests for line-level cleaning: metrics against a pure Python reference, and rules on handwritten examples."""

import random
import re
from collections import Counter

from caremill.llm.corpus import read_labels
from caremill.llm.quality_rules import LineRules, clean_lines, compute_line_quality
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    make_rows_with_edge_cases,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(9)
    distinct_words = [f"w{i}." for i in range(60)]
    texts = [
        *(" ".join(distinct_words[:count]) for count in (49, 50)),
        *(" ".join(distinct_words[:count] + distinct_words[:15]) for count in (44, 45)),
        "a a a a",
        "line\nLine\nline\r\nline\n\n \n \n<b>#1 & $2</b>",
        "\n".join(generate_text(rng, 20) for _ in range(10_000)),
    ]
    rows = make_rows_with_edge_cases(texts)
    assert_same_rows(
        clean_lines(documents(spark, rows)).select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    first, second = (generate_text(random.Random(seed), 40) for seed in (1, 2))
    lines = [
        *("Home | News | Contact.", "» Next page", first, ""),
        *("We use cookies.", "Wait!", "Wait!"),
        *("a heading without a stop", "BUY!! NOW!! $$$", second, "これは文です。"),
    ]
    row = clean_lines(documents(spark, [(1, "\n".join(lines))])).first()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)
    assert (
        row.clean_text == "\n".join([first, "", "Wait!", second, "これは文です。"])
        and row.kept
    )


def test_removed_fraction_threshold_is_inclusive(spark):
    rows = [(1, "Four.\nlost1"), (2, "Four.\nlost12"), (3, None)]
    result_df = clean_lines(
        documents(spark, rows),
        LineRules(min_words=1, navigation_labels=(), boilerplate_phrases=()),
    )
    expected = [
        (1, 0.5, True, "Four."),
        (2, 6 / 11, False, "Four."),
        (3, 0.0, False, ""),
    ]
    assert_same_rows(
        result_df.select("doc_id", "lost_share", "kept", "clean_text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).isEmpty()


def test_metrics_and_accuracy_on_stored_corpus(spark, small_data):
    quality_df = compute_line_quality(spark, small_data)
    rows = read_parquet_rows(small_data, "documents", "doc_id", "text")
    assert_same_rows(
        quality_df.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    labelled = (
        quality_df.where("n_words >= 50")
        .join(read_labels(spark, small_data), "doc_id")
        .toPandas()
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99
