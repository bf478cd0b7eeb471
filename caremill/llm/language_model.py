"""Document scoring with a hidden Markov language model trained on the whole corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Spark
counts all tokens by 64-bit hash. The most frequent words get their own HMM symbols and are sent to
every task. All other words share one symbol, whose probability is split among them by count. Their
counts stay in a DataFrame that is joined when scoring, so the vocabulary size is unbounded.

Each Baum-Welch iteration sums the expected counts within each partition and then across
partitions. Only the fixed-size total is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    struct,
)

from caremill.functions.aggregates import total
from caremill.llm.arrays import (
    pack_binary,
    to_list_array,
    sizes_to_offsets,
    split_by_size,
    expand_segment_indices,
    unpack_binary,
)
from caremill.llm.corpus import (
    Columns,
    document_key,
    in_fold,
    map_texts,
    apply_text_udf,
    read_documents,
    unique_column_name,
    with_fields,
)
from caremill.llm.hidden_markov import HiddenMarkovChain
from caremill.llm.texts import NON_SPACE, Spans, TextBatch
from caremill.operators.joins import lookup_join
from caremill.storage import ScratchSpace

# Symbols are stored as uint16. Common word ids start after the two reserved symbols.
_END, _RARE, _FIRST_WORD = 0, 1, 2
MAX_COMMON_WORDS = 2**16 - _FIRST_WORD
# A common word must occur at least once per this many tokens, which caps the number of words to rank.
_MAX_COMMON_WORD_INVERSE_FREQUENCY = 4_000_000
# Additive smoothing for every token count. Unseen words are treated as one extra vocabulary entry.
_SMOOTHING = 0.5
_CHUNK_BYTES = 8 << 20
_TOKENS_PER_CHUNK = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the ``common`` words, plus totals for the training corpus."""

    common: pd.Index
    common_counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def masses(self) -> np.ndarray:
        """The smoothed count of each symbol. The rare-word symbol also covers unseen words."""
        n_rare_tokens = self.n_tokens - self.n_texts - self.common_counts.sum()
        n_rare_words = self.n_distinct - min(self.n_texts, 1) - len(self.common)
        counts = np.concatenate(
            [
                [self.n_texts, n_rare_tokens + _SMOOTHING * n_rare_words],
                self.common_counts,
            ]
        )
        return counts + _SMOOTHING

    def encode(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol ids, with an end symbol after each text, and a mask of the rare or unseen words."""
        word_ids = self.common.get_indexer(words.hashes.view(np.int64))
        return (
            np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END).astype(
                np.uint16
            ),
            word_ids < 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``chain``, its ``vocabulary``, and a ``rare_words`` table with ``word`` and ``count`` columns."""

    chain: HiddenMarkovChain
    vocabulary: Vocabulary
    rare_words: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each text's log10 probability as ``score``, along with supporting metrics.

        The metrics are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10
        probability under a smoothed unigram model). A null or empty text is scored as a single end token.
        """
        spark = documents.sparkSession
        schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
        metrics = apply_text_udf(
            spark,
            partial(_score_symbols, self.chain, self.vocabulary),
            schema,
            _CHUNK_BYTES,
        )
        with ScratchSpace(spark) as scratch:
            texts = documents.select(document_key(), "text")
            scored = scratch.save(
                with_fields(texts, metrics).drop("text").dropDuplicates(["key"])
            )
            rare_tokens = scored.select("key.*", explode("rare").alias("word"))
            log_prob_gain = log10(col("count") / _SMOOTHING + 1)
            adjustments = (
                lookup_join(rare_tokens, self.rare_words, ["word"], "inner")
                .groupBy("id", "checksum")
                .agg(count("*").alias("seen"), F.sum(log_prob_gain).alias("gain"))
                .select(struct("id", "checksum").alias("key"), "seen", "gain")
            )
            key = unique_column_name(documents, "key")
            result = unique_column_name(documents, "figures")
            totals = scratch.keep(
                scored.join(adjustments, "key", "left")
                .fillna(0, ["seen", "gain"])
                .select(
                    col("key").alias(key),
                    struct(
                        "n_tokens",
                        (col("n_known") + col("seen")).alias("n_known"),
                        *[
                            (col(name) + col("gain")).alias(name)
                            for name in ("base_score", "score")
                        ],
                    ).alias(result),
                )
            )
        return with_fields(
            documents.withColumn(key, document_key()).join(totals, key), col(result)
        ).drop(key, result)


def _words(texts: TextBatch) -> Spans:
    return texts.lower().words(NON_SPACE)


def _score_symbols(
    chain: HiddenMarkovChain, vocabulary: Vocabulary, texts: TextBatch
) -> Columns:
    """Return each text's metrics, treating all rare words as unseen, along with those words' hashes."""
    words = _words(texts)
    symbols, is_rare = vocabulary.encode(words)
    lengths = words.counts + 1
    smoothed_counts = vocabulary.masses
    n_rare = np.bincount(words.owners[is_rare], minlength=len(texts))
    unseen_penalty = n_rare * np.log10(_SMOOTHING / smoothed_counts[_RARE])
    unigram_log_probs = np.log10(
        smoothed_counts
        / (vocabulary.n_tokens + _SMOOTHING * (vocabulary.n_distinct + 1))
    )
    return {
        "n_tokens": lengths,
        "n_known": words.counts - n_rare + (vocabulary.n_texts > 0),
        "base_score": np.add.reduceat(
            unigram_log_probs[symbols], sizes_to_offsets(lengths)[:-1]
        )
        + unseen_penalty,
        "score": chain.log10_likelihoods(lengths, symbols) + unseen_penalty,
        "rare": to_list_array(n_rare, words.hashes[is_rare].view(np.int64)),
    }


def fit_language_model(
    documents: DataFrame,
    states: int = 8,
    iterations: int = 6,
    max_words: int = MAX_COMMON_WORDS,
    min_count: int = 3,
    segment_tokens: int = 512,
) -> LanguageModel:
    """Train an HMM with ``states`` hidden states on all tokens, using ``iterations`` rounds of Baum-Welch.

    The ``max_words`` most frequent words with at least ``min_count`` occurrences get their own
    emission probabilities, with ties broken by hash. For training only, long texts are split into
    segments of ``segment_tokens`` to bound the memory used by the backward pass. With no documents,
    every token is unknown.
    """
    if not 0 <= max_words <= MAX_COMMON_WORDS:
        raise ValueError(f"max_words must be from 0 to {MAX_COMMON_WORDS}.")
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        partial_counts = map_texts(
            documents.select("text"),
            _count_words,
            "word bigint, count bigint",
            _CHUNK_BYTES,
        )
        counts = scratch.save(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        is_end = col("word").isNull()
        totals = counts.agg(total("count", is_end), total("count"), count("*")).first()
        frequent = counts.where(
            ~is_end
            & (
                col("count")
                >= max(min_count, totals[1] // _MAX_COMMON_WORD_INVERSE_FREQUENCY)
            )
        )
        common = frequent.orderBy(desc("count"), "word").limit(max_words).toArrow()
        vocabulary = Vocabulary(
            pd.Index(common["word"].to_numpy()), common["count"].to_numpy(), *totals
        )
        common_words = broadcast(
            spark.createDataFrame(common.select(["word"]), "word bigint")
        )
        rare_words = scratch.keep(
            counts.where(~is_end).join(common_words, "word", "left_anti")
        )

        encode_segments = partial(_segments, vocabulary, segment_tokens)
        segments = scratch.save(
            map_texts(documents.select("text"), encode_segments, "symbols binary")
        )
        frequencies = vocabulary.masses / vocabulary.masses.sum()
        chain = HiddenMarkovChain.initial(frequencies, states)
        for _ in range(iterations):
            chain = HiddenMarkovChain.from_counts(
                expected_counts(chain, segments), frequencies
            )
    return LanguageModel(chain, vocabulary, rare_words)


def _count_words(_: pa.RecordBatch, texts: TextBatch) -> Columns:
    """Count each word in a chunk. End-of-text tokens are counted under a null word."""
    words, counts = pc.value_counts(
        pa.array(_words(texts).hashes.view(np.int64))
    ).flatten()
    return {
        "word": pa.concat_arrays([words, pa.nulls(1, pa.int64())]),
        "count": np.append(counts, len(texts)),
    }


def _segments(
    vocabulary: Vocabulary, segment_tokens: int, _: pa.RecordBatch, texts: TextBatch
) -> Columns:
    words = _words(texts)
    text_indices, segment_indices = expand_segment_indices(
        words.counts // segment_tokens + 1
    )
    lengths = np.minimum(
        words.counts[text_indices] + 1 - segment_indices * segment_tokens,
        segment_tokens,
    )
    return {"symbols": pack_binary(lengths, vocabulary.encode(words)[0])}


def expected_counts(chain: HiddenMarkovChain, segments: DataFrame) -> np.ndarray:
    """Sum the Baum-Welch expected counts over all rows of packed uint16 ``symbols``."""
    n_symbols, states = chain.emissions.shape
    shape = (n_symbols + 1 + states, states)
    state_cols = [f"state_{state}" for state in range(states)]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for rows in split_by_size(
                pc.binary_length(batch["symbols"]).to_numpy() // 2, _TOKENS_PER_CHUNK
            ):
                counts += chain.expected_counts(
                    *unpack_binary(batch["symbols"][rows], np.uint16)
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
        )

    sums = segments.mapInArrow(
        sum_partition,
        ", ".join(["row bigint", *(f"{name} double" for name in state_cols)]),
    )
    totals = (
        sums.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in state_cols])
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in state_cols]
    )
    return counts


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on the corpus with a fifth held out."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", in_fold(1, 5).alias("held_out"), "text"
    )
    model = fit_language_model(documents.where(~col("held_out")))
    train_tokens = lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    scored = model.score(documents)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
