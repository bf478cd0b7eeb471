"""License text detection by n-gram matching and diagonal voting.

1. The rolling hash of every word trigram is joined to its positions in the templates.
2. Each hit votes for a diagonal: its document position minus its template position. An exact
   match puts all its votes on one diagonal, and each inserted or deleted word shifts it by one.
3. Diagonals no further apart than the template's maximum edit distance are merged into a band.
4. If a band has enough votes for a match within that edit distance, its span is aligned with
   the template at the word level.

Only hits are shuffled, and only documents with a candidate band are read again. Words are runs of
ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from caremill.llm.arrays import to_list_array
from caremill.llm.corpus import (
    KEY_TYPE,
    Columns,
    arrow_schema,
    attach_results,
    document_key,
    map_texts,
    apply_text_udf,
    read_documents,
    with_fields,
    join_texts,
)
from caremill.llm.license_templates import NAME_TEMPLATES, TEMPLATES, Template
from caremill.llm.texts import ALPHANUMERIC, Spans, TextBatch
from caremill.operators.frames import create_literal_df
from caremill.storage import ScratchSpace

NGRAM_WORDS = 3
# Shorter templates must match exactly, since one changed word could name a different license.
MIN_FUZZY_MATCH_WORDS = 10
# Caps the size of the broadcast table of template n-grams.
MAX_TEMPLATE_WORDS = 1_000_000

_FINDINGS_SCHEMA = "findings array<struct<start: int, end: int, template: int, label: string, similarity: double, leads: boolean>>"


def _words(texts: TextBatch) -> Spans:
    return texts.lower().words(ALPHANUMERIC)


class LicenseScanner:
    """Matches ``templates``, allowing up to ``edit_percent`` of words to be substituted, inserted or deleted."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, edit_percent: int = 20
    ) -> None:
        words = _words(
            TextBatch.of(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"Every template needs words, and all together at most {MAX_TEMPLATE_WORDS}."
            )
        if not 0 <= edit_percent <= 25:
            raise ValueError(
                "edit_percent must be from 0 to 25, or a copy might keep no run of three words."
            )
        self._labels = [template.label for template in templates]
        self._words = words
        self._wordings = np.split(words.hashes, words.offsets[1:-1])
        self._gram_lengths = np.minimum(words.counts, NGRAM_WORDS)
        self._edits = np.where(
            words.counts >= MIN_FUZZY_MATCH_WORDS, words.counts * edit_percent // 100, 0
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words`` and a ``findings`` array ordered by position, which is empty for a null text.

        Each finding has ``start`` and ``end`` word offsets, a ``template`` index, a ``label`` and a
        ``similarity`` (one minus the edit ratio). ``leads`` is true unless most of the span is covered
        by a finding with more matched words, with ties going to the earlier template. For example,
        "General Public License" matches inside "Lesser General Public License" with ``leads`` false.
        """
        spark = documents.sparkSession
        texts = documents.select(document_key(), "text")
        findings_type = arrow_schema(_FINDINGS_SCHEMA).field("findings").type

        def verify_batch(batch: pa.RecordBatch, chunk: TextBatch) -> Columns:
            words = _words(chunk)
            hashes = np.split(words.hashes, words.offsets[1:-1])
            batch_findings = map(self._verify, hashes, batch["bands"].to_pylist())
            return {
                "key": batch["key"],
                "findings": pa.array(batch_findings, findings_type),
            }

        with ScratchSpace(spark) as scratch:
            candidates = join_texts(scratch.save(self._bands(texts)), texts)
            findings = scratch.keep(
                map_texts(
                    candidates, verify_batch, f"key {KEY_TYPE}, {_FINDINGS_SCHEMA}"
                ).distinct()
            )
        word_counts = apply_text_udf(
            spark, lambda chunk: {"n_words": _words(chunk).counts}, "n_words bigint"
        )
        return attach_results(with_fields(documents, word_counts), findings, "findings")

    def _template_grams(self, spark: SparkSession) -> DataFrame:
        """Return one row per template n-gram. The vote threshold allows for each edit breaking up to n n-grams."""
        min_votes = (
            self._words.counts
            - self._gram_lengths
            + 1
            - self._gram_lengths * self._edits
        )
        rows = [
            (
                ngram,
                template_id,
                position,
                self._edits[template_id],
                min_votes[template_id],
            )
            for length in np.unique(self._gram_lengths)
            for template_id, position, ngram in zip(
                *(array.view(np.int64) for array in self._words.grams(length))
            )
            if self._gram_lengths[template_id] == length
        ]
        return create_literal_df(
            spark,
            rows,
            "gram bigint, template int, template_place int, edits int, needed int",
        )

    def _document_grams(self, batch: pa.RecordBatch, texts: TextBatch) -> Columns:
        """Return one row per text and template n-gram length, with the n-gram hashes in text order."""
        words = _words(texts)
        lengths = np.unique(self._gram_lengths)
        counts = np.concatenate(
            [np.maximum(words.counts - length + 1, 0) for length in lengths]
        )
        hashes = np.concatenate([words.grams(length)[2] for length in lengths]).view(
            np.int64
        )
        return {
            "key": pa.concat_arrays([batch["key"]] * len(lengths)),
            "grams": to_list_array(counts, hashes),
        }

    def _bands(self, texts: DataFrame) -> DataFrame:
        """Return each document's diagonal ``bands`` that meet the vote threshold, omitting documents with none."""
        ngrams = map_texts(
            texts, self._document_grams, f"key {KEY_TYPE}, grams array<bigint>"
        )
        diagonal = col("diagonal")
        window = Window.partitionBy("key").orderBy("template", "diagonal")
        is_same_band = (lag("template").over(window) == col("template")) & (
            diagonal - lag(diagonal).over(window) <= col("edits")
        )
        return (
            ngrams.select("key", posexplode("grams").alias("place", "gram"))
            .join(broadcast(self._template_grams(texts.sparkSession)), "gram")
            .groupBy(
                "key",
                "template",
                "edits",
                "needed",
                (col("place") - col("template_place")).alias("diagonal"),
            )
            .agg(count("*").alias("votes"))
            .withColumn("begins", when(is_same_band, 0).otherwise(1))
            .withColumn("band", F.sum("begins").over(window))
            .groupBy("key", "template", "needed", "band")
            .agg(
                F.min(diagonal).alias("low"),
                F.max(diagonal).alias("high"),
                F.sum("votes").alias("votes"),
            )
            .where(col("votes") >= col("needed"))
            .groupBy("key")
            .agg(collect_list(F.array("template", "low", "high")).alias("bands"))
        )

    def _verify(self, words: np.ndarray, bands: list[list[int]]) -> list[tuple]:
        """Verify a document's candidate bands against its word hashes and return the findings."""
        matches = set()
        for template_id, low, high in bands:
            pattern = self._wordings[template_id]
            max_edits = int(self._edits[template_id])
            pending_spans = [
                (
                    max(low - max_edits, 0),
                    min(high + len(pattern) + max_edits, len(words)),
                )
            ]
            while pending_spans:
                span_start, span_end = pending_spans.pop()
                if span_end - span_start < len(pattern) - max_edits:
                    continue
                edits, start, end = align(pattern, words[span_start:span_end])
                if edits <= max_edits:
                    matches.add(
                        (
                            2 * edits - len(pattern),
                            template_id,
                            span_start + start,
                            span_start + end,
                            edits,
                        )
                    )
                    pending_spans += [
                        (span_start, span_start + start),
                        (span_start + end, span_end),
                    ]

        findings = []
        is_covered = np.zeros(len(words), bool)
        for _, template_id, start, end, edits in sorted(matches):
            is_primary = 2 * np.count_nonzero(is_covered[start:end]) <= end - start
            is_covered[start:end] |= is_primary
            similarity = 1 - edits / len(self._wordings[template_id])
            findings.append(
                (
                    start,
                    end,
                    template_id,
                    self._labels[template_id],
                    similarity,
                    bool(is_primary),
                )
            )
        return sorted(findings)


def align(pattern: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``words``, and that span's start and end.

    Each dynamic programming cell stores ``edits * edit_cost + start``, where ``start`` is the offset
    of its best span.
    """
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in pattern:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + (words != word) * edit_cost, out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def find_license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where it names the MIT, Apache or General Public License, and all licenses found."""
    scanned = LicenseScanner().scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    name_findings = F.filter(
        "findings", lambda finding: finding["template"] < len(NAME_TEMPLATES)
    )
    primary_findings = F.filter("findings", lambda finding: finding["leads"])

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(name_findings).cast("bigint").alias("n_base"),
        array_min(name_findings["start"]).cast("bigint").alias("first_word"),
        array_max(name_findings["start"]).cast("bigint").alias("last_word"),
        format_labels(name_findings).alias("base_labels"),
        format_labels(concat(name_findings, primary_findings)).alias("labels"),
        coalesce(array_max("findings.similarity"), lit(0.0)).alias("score"),
    )
