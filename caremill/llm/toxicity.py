"""Toxicity scoring with a distance-weighted k-nearest-neighbours classifier.

Abuse is usually a few words in a long text, so using all words would match examples by topic. The
vocabulary is therefore limited to terms whose frequency differs significantly between toxic and
non-toxic examples. Each out-of-vocabulary (OOV) word acts as its own dimension with weight 1: it
matches nothing but increases the vector norm, so a single suspicious word counts for less in a
long text than in a short one.

Neighbours are ranked by the exact cosine similarity of these TF-IDF vectors, with document
frequencies from the whole corpus. Closer neighbours get larger vote weights. Platt scaling (Platt,
1999) converts the two vote totals into a probability. It is fitted on a held-out fifth of the
examples, scored using terms and neighbours from the other four fifths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from caremill.llm.arrays import (
    flag_run_starts,
    mix64,
    to_struct_list_array,
    expand_segment_indices,
)
from caremill.llm.block_max import BlockMaxIndex
from caremill.llm.corpus import (
    Columns,
    in_fold,
    map_texts,
    apply_text_udf,
    read_documents,
    read_labels,
    sample_training_data,
    with_fields,
)
from caremill.llm.fitting import SparseRows, minimize, sigmoid
from caremill.llm.texts import ALPHANUMERIC, Spans, TextBatch
from caremill.storage import ScratchSpace

# A term must pass a likelihood-ratio test at p = 0.001 and be this many times as frequent in one class.
MIN_LLR_STATISTIC = 10.8
MIN_RATE_RATIO = 4

# Added to each distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.1
# Identity calibration: uses the raw vote ratio as the odds.
_DEFAULT_CALIBRATION = np.array([1.0, -1.0, 0.0])
_TERM_COUNT_CHUNK_BYTES = 4 << 20
_OUTPUT_SCHEMA = "score double, evidence array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"


def _words(texts: TextBatch) -> Spans:
    return texts.lower().words(ALPHANUMERIC)


def _count_terms(vocabulary: pd.Index, texts: TextBatch) -> SparseRows:
    """Count term occurrences per text, with an extra final column for all OOV words."""
    words = _words(texts)
    columns = vocabulary.get_indexer(words.hashes.view(np.int64))
    return SparseRows.counting(
        len(texts), words.owners, np.where(columns < 0, len(vocabulary), columns)
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors. Columns with an IDF of 0 are OOV and only affect the norm.

    Term frequency is the square root of the count, so repeating a text does not change its vector.
    """
    weights = np.sqrt(counts.values, dtype=np.float64) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(np.where(weights > 0, weights**2, counts.values)))
    return counts._replace(values=weights / norms[counts.rows]).where(weights > 0)


class _KnnClassifier:
    """Distance-weighted k-NN classifier over labelled term count vectors."""

    def __init__(
        self, counts: SparseRows, idf: np.ndarray, is_toxic: np.ndarray, neighbours: int
    ) -> None:
        self.is_toxic = is_toxic
        self._idf = idf
        self._index = BlockMaxIndex(_tf_idf(counts, idf), len(idf))
        self._neighbours = neighbours

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return ``[log(toxic votes), log(non-toxic votes), 1]`` and the nearest neighbours of each row.

        The class prior adds one vote, which determines the result for rows without neighbours.
        """
        nearest = self._index.nearest(_tf_idf(counts, self._idf), self._neighbours)
        weights = nearest.values / (1 - nearest.values + _MIN_DISTANCE)
        prior = (self.is_toxic.sum() + 0.1) / (len(self.is_toxic) + 1)
        toxic_votes = nearest.row_sums(weights * self.is_toxic[nearest.columns]) + prior
        non_toxic_votes = (
            nearest.row_sums(weights * ~self.is_toxic[nearest.columns]) + 1 - prior
        )
        return (
            np.column_stack(
                [np.log(toxic_votes), np.log(non_toxic_votes), np.ones(counts.size)]
            ),
            nearest,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted vocabulary, k-NN classifier, example ids and calibration weights that map votes to log-odds."""

    vocabulary: pd.Index
    jury: _KnnClassifier
    example_ids: np.ndarray
    calibration: np.ndarray

    def score(self, documents: DataFrame, max_evidence: int = 5) -> DataFrame:
        """Add each document's toxicity probability as ``score``, along with its ``evidence``.

        ``evidence`` lists the nearest neighbours in order, as ``doc_id``, ``toxic`` and ``cosine``, with
        ties broken by text hash. A text with no vocabulary terms, such as a null or empty one, has no
        evidence and gets the score calibrated for such examples. Only the text is used for scoring.
        """
        return with_fields(
            documents,
            apply_text_udf(
                documents.sparkSession,
                partial(self._score, max_evidence),
                _OUTPUT_SCHEMA,
            ),
        )

    def _score(self, max_evidence: int, texts: TextBatch) -> Columns:
        votes, nearest = self.jury.vote(_count_terms(self.vocabulary, texts))
        neighbour_counts = np.bincount(nearest.rows, minlength=len(texts))
        top_neighbours = nearest.where(
            expand_segment_indices(neighbour_counts)[1] < max_evidence
        )
        evidence = to_struct_list_array(
            np.minimum(neighbour_counts, max_evidence),
            doc_id=self.example_ids[top_neighbours.columns],
            toxic=self.jury.is_toxic[top_neighbours.columns],
            cosine=np.minimum(top_neighbours.values, 1),
        )
        return {"score": sigmoid(votes @ self.calibration), "evidence": evidence}


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 50,
    max_terms: int = 20_000,
    max_rows: int = 50_000,
    max_bytes: int = 160 << 20,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    The training sample is capped at ``max_rows`` documents and ``max_bytes`` of text, and the vocabulary
    at the ``max_terms`` most discriminative terms. Null labels are ignored, and a document with
    conflicting labels counts as toxic. With no training examples, every text scores 0.1.
    """
    spark = documents.sparkSession
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("label")
    )
    with ScratchSpace(spark) as scratch:
        sample = sample_training_data(
            documents, binary_labels, max_rows, max_bytes
        ).withColumn("draw", xxhash64("text"))
        examples = scratch.save(
            sample.withColumn("calibrates", pmod("draw", lit(5)) == 0)
        )
        terms = _select_discriminative_terms(examples, max_terms)
        vocabulary = pd.Index(terms["term"].to_numpy())
        vectors = apply_text_udf(
            spark,
            lambda texts: _count_terms(vocabulary, texts).to_lists(),
            SparseRows.FIELDS,
        )
        table = with_fields(examples, vectors).drop("text").toArrow().sort_by("draw")

    counts = SparseRows.from_lists(table)
    idf = _compute_idf(documents, vocabulary)
    is_toxic = table["label"].to_numpy()
    is_calibration = table["calibrates"].to_numpy()
    train_idf = idf * np.append(terms["tells_without"].to_numpy(), False)
    train_knn = _KnnClassifier(
        counts.where(~is_calibration[counts.rows]), train_idf, is_toxic, neighbours
    )
    votes, _ = train_knn.vote(counts.where(is_calibration[counts.rows]))
    calibration = minimize(
        partial(_calibration_loss, votes[is_calibration], is_toxic[is_calibration]),
        _DEFAULT_CALIBRATION,
        50,
    )
    return ToxicityModel(
        vocabulary,
        _KnnClassifier(counts, idf, is_toxic, neighbours),
        table["doc_id"].to_numpy(),
        calibration,
    )


def _count_document_frequencies(rows: pa.RecordBatch, texts: TextBatch) -> Columns:
    """Count each word's document frequency in a batch, for each of the four (split, label) groups."""
    words = _words(texts)
    keys = words.hashes + mix64(words.owners)
    order = np.argsort(keys)
    unique_indices = order[flag_run_starts(keys[order])]
    term_ids, terms = pd.factorize(words.hashes[unique_indices].view(np.int64))
    groups = rows["kind"].to_numpy()[words.owners[unique_indices]]
    doc_freqs = {
        f"n{kind}": np.bincount(term_ids[groups == kind], minlength=len(terms))
        for kind in range(4)
    }
    return {"term": terms, **doc_freqs}


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Select the top terms by log-likelihood ratio.

    ``tells_without`` flags the terms that also qualify when the calibration split is excluded.
    """
    tagged_examples = examples.select(
        (2 * col("calibrates").cast("int") + col("label").cast("int")).alias("kind"),
        "text",
    )
    sizes = tagged_examples.agg(
        *[count_if(col("kind") == kind) for kind in range(4)]
    ).first()
    partial_counts = map_texts(
        tagged_examples,
        _count_document_frequencies,
        "term bigint, n0 int, n1 int, n2 int, n3 int",
        _TERM_COUNT_CHUNK_BYTES,
    )
    doc_freqs = [F.sum(f"n{kind}") for kind in range(4)]
    train_llr = _llr_statistic(doc_freqs[1], sizes[1], doc_freqs[0], sizes[0])
    overall_llr = _llr_statistic(
        doc_freqs[1] + doc_freqs[3],
        sizes[1] + sizes[3],
        doc_freqs[0] + doc_freqs[2],
        sizes[0] + sizes[2],
    )
    return (
        partial_counts.groupBy("term")
        .agg(
            greatest(train_llr, overall_llr).alias("evidence"),
            (train_llr >= MIN_LLR_STATISTIC).alias("tells_without"),
        )
        .where(col("evidence") >= MIN_LLR_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )


def _llr_statistic(
    toxic_count: Column, toxic_total: int, non_toxic_count: Column, non_toxic_total: int
) -> Column:
    """Return the likelihood-ratio statistic for a term's two class rates, or 0 below ``MIN_RATE_RATIO``."""

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            when(count > 0, count * log(count / max(total, 1))).otherwise(0.0)
            for count in (doc_freq, total - doc_freq)
        )

    rates = toxic_count / max(toxic_total, 1), non_toxic_count / max(non_toxic_total, 1)
    llr = (
        log_likelihood(toxic_count, toxic_total)
        + log_likelihood(non_toxic_count, non_toxic_total)
        - log_likelihood(toxic_count + non_toxic_count, toxic_total + non_toxic_total)
    )
    return when(greatest(*rates) >= MIN_RATE_RATIO * least(*rates), 2 * llr).otherwise(
        0.0
    )


def _compute_idf(documents: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents, with 0 for the OOV column."""

    def count_documents(_: pa.RecordBatch, texts: TextBatch) -> Columns:
        counts = np.bincount(
            _count_terms(vocabulary, texts).columns, minlength=len(vocabulary) + 1
        )
        counts[-1] = len(texts)
        return {"column": np.flatnonzero(counts), "documents": counts[counts > 0]}

    partial_counts = map_texts(
        documents.select("text"),
        count_documents,
        "column int, documents bigint",
        _TERM_COUNT_CHUNK_BYTES,
    )
    doc_freqs = (
        partial_counts.groupBy("column")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.bincount(
        doc_freqs["column"].to_numpy(),
        doc_freqs["documents"].to_numpy(),
        len(vocabulary) + 1,
    )
    return np.append(1 + np.log((counts[-1] + 1) / (counts[:-1] + 1)), 0)


def _calibration_loss(
    votes: np.ndarray, is_toxic: np.ndarray, calibration: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log loss, L2-regularized toward the default calibration, and its gradient."""
    logits = votes @ calibration
    delta = calibration - _DEFAULT_CALIBRATION
    loss = (np.logaddexp(0, logits) - is_toxic * logits).sum() + delta @ delta / 2
    return loss, (sigmoid(logits) - is_toxic) @ votes + delta


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its three nearest examples, holding out 20% from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(documents, read_labels(spark, data_dir).where(~held_out))
    return model.score(documents.select("doc_id", "text"), max_evidence=3).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(col("evidence.doc_id").cast("array<string>"), ",").alias(
            "nearest_examples"
        ),
    )
