"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

Words are delimited by ASCII whitespace and lines by line feeds. The rules apply to each document
independently, so the job is a single pass without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from caremill.llm.arrays import flag_run_starts, to_list_array, mix64
from caremill.llm.corpus import Columns, apply_text_udf, read_documents, with_fields
from caremill.llm.texts import NON_SPACE, Spans, TextBatch, byte_set

# Link and button labels that appear on their own line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "share",
    "print",
    "contact us",
    "about us",
)
# Web page boilerplate: legal footers, consent banners, calls to action and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "lorem ipsum",
)
# Sentence-ending punctuation in Latin, Chinese, Japanese, Indic and Arabic scripts.
_SENTENCE_END = "[.!?…。！？।؟۔]"
# Separator between menu items or breadcrumbs.
_MENU_SEPARATOR = r"\s[|>»›•·]\s"

_SYMBOLS = byte_set(b"#*$%&|<>")
_NOISE_CHARACTERS = byte_set(b"#*$%&|<>!?")
# Non-whitespace bytes, excluding UTF-8 continuation bytes so that each character counts once.
_WORD_CHARACTERS = byte_set(
    byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 0b10
)

_OUTPUT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_navigation_lines bigint, n_boilerplate_lines bigint, "
    "n_punctuation_lines bigint, lost_share double, clean_text binary"
)


@dataclass(frozen=True)
class LineRules:
    """Quality rules and their thresholds. A non-blank line is removed by the first rule it matches:

    - navigation: it is one of the ``navigation_labels``, or a menu, meaning its count of separators
      such as ``|`` is at least two and at least ``menu_percent`` of its word count;
    - boilerplate: it duplicates an earlier line, or contains one of the ``boilerplate_phrases`` and
      has at most ``boilerplate_words`` words;
    - punctuation: it has no sentence-ending punctuation, or its count of symbols, exclamation marks
      and question marks exceeds both two and ``clutter_percent`` of its word count.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` of them are in repeated trigrams. Otherwise it is kept unless the removed lines
    account for more than ``lost_percent`` of its non-whitespace characters.
    """

    min_words: int = 50
    repeat_percent: int = 50
    lost_percent: int = 50
    menu_percent: int = 20
    clutter_percent: int = 50
    boilerplate_words: int = 40
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def judge(self, texts: TextBatch) -> Columns:
        """Return the quality metrics, ``kept`` flag and cleaned text for each document."""
        words = texts.words(NON_SPACE)
        lines = texts.lines()

        def sum_per_doc(line_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(line_values, lines.offsets[:-1], dtype=np.int64)

        words_per_line = np.diff(
            np.searchsorted(words.starts, lines.starts), append=len(words)
        )
        chars_per_line = _count(lines, _WORD_CHARACTERS)
        is_duplicate = _flag_duplicate_lines(lines, words_per_line > 0)
        is_navigation, is_boilerplate, has_bad_punctuation = self._broken_rules(
            lines, words_per_line, is_duplicate
        )
        keep_mask = ~(is_navigation | is_boilerplate | has_bad_punctuation)

        repeated_word_counts = _count_repeated_trigram_words(words)
        total_chars = sum_per_doc(chars_per_line)
        removed_chars = sum_per_doc(chars_per_line * ~keep_mask)
        base_failed = (words.counts < self.min_words) | (
            100 * repeated_word_counts > self.repeat_percent * words.counts
        )
        retained_lines = to_list_array(
            sum_per_doc(keep_mask), lines.where(keep_mask).to_arrow()
        )
        return {
            "n_words": words.counts,
            "word_chars": total_chars,
            "n_symbols": sum_per_doc(_count(lines, _SYMBOLS)),
            "n_dup_lines": sum_per_doc(is_duplicate),
            "n_repeat_words": repeated_word_counts,
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * removed_chars <= self.lost_percent * total_chars),
            "n_navigation_lines": sum_per_doc(is_navigation),
            "n_boilerplate_lines": sum_per_doc(is_boilerplate),
            "n_punctuation_lines": sum_per_doc(has_bad_punctuation),
            "lost_share": removed_chars / np.maximum(total_chars, 1),
            "clean_text": pc.binary_join(
                retained_lines, pa.scalar(b"\n", pa.large_binary())
            ),
        }

    def _broken_rules(
        self, lines: Spans, words_per_line: np.ndarray, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        line_texts = lines.to_arrow(pa.large_string())

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(
                line_texts, pattern, ignore_case=True
            ).to_numpy(zero_copy_only=False)

        separator_counts = pc.count_substring_regex(
            line_texts, _MENU_SEPARATOR
        ).to_numpy()
        is_menu = (separator_counts >= 2) & (
            100 * separator_counts >= self.menu_percent * words_per_line
        )
        is_navigation = is_menu | matches(
            rf"^[^\pL\pN]*{_build_alternation_regex(self.navigation_labels)}[^\pL\pN]*$"
        )
        is_notice = (words_per_line <= self.boilerplate_words) & matches(
            rf"\b{_build_alternation_regex(self.boilerplate_phrases)}\b"
        )
        is_boilerplate = (is_duplicate | is_notice) & ~is_navigation
        noise_counts = _count(lines, _NOISE_CHARACTERS)
        is_noisy = (noise_counts > 2) & (
            100 * noise_counts > self.clutter_percent * words_per_line
        )
        has_bad_punctuation = (
            (words_per_line > 0)
            & (is_noisy | ~matches(_SENTENCE_END))
            & ~is_navigation
            & ~is_boilerplate
        )
        return is_navigation, is_boilerplate, has_bad_punctuation


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"


def _count(lines: Spans, byte_mask: bytes) -> np.ndarray:
    return np.add.reduceat(lines.texts.flags(byte_mask), lines.starts, dtype=np.int64)


def _flag_duplicate_lines(lines: Spans, has_words: np.ndarray) -> np.ndarray:
    """Flag non-blank lines that duplicate an earlier line in the same document."""
    non_blank_lines = lines.where(has_words)
    _, first_indices = np.unique(
        non_blank_lines.hashes + mix64(non_blank_lines.owners), return_index=True
    )
    is_duplicate = has_words.copy()
    is_duplicate[np.flatnonzero(has_words)[first_indices]] = False
    return is_duplicate


def _count_repeated_trigram_words(words: Spans) -> np.ndarray:
    """Count, per document, the words covered by trigrams that occur more than once in it."""
    doc_indices, positions, hashes = words.grams(3)
    keys = hashes + mix64(doc_indices)
    sort_order = np.argsort(keys)
    duplicate_ranks = np.flatnonzero(~flag_run_starts(keys[sort_order]))
    repeated_trigrams = sort_order[
        np.concatenate([duplicate_ranks - 1, duplicate_ranks])
    ]
    first_word_indices = (
        words.offsets[doc_indices[repeated_trigrams]] + positions[repeated_trigrams]
    )
    is_covered = np.zeros(len(words), bool)
    is_covered[first_word_indices[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.texts))


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and ``base_failed`` if it fails the base checks. Cleaning metrics: the number
    of lines removed by each rule, and ``lost_share``. Null or empty text has no words and is not kept.
    A metric equal to its threshold passes.
    """
    with_metrics = with_fields(
        documents, apply_text_udf(documents.sparkSession, rules.judge, _OUTPUT_SCHEMA)
    )
    return with_metrics.withColumn(
        "clean_text", with_metrics["clean_text"].cast("string")
    )


def compute_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and ``kept`` flag using the default rules."""
    return clean_lines(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text", "clean_text"
    )
