"""Tests for fold assignment, training data sampling and joining results back to documents."""

import zlib
from collections import Counter

import pytest

from caremill.llm import corpus
from caremill.llm.corpus import document_key, in_fold, sample_training_data, join_texts
from caremill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents


def test_assigns_folds_by_crc32_of_doc_id(spark):
    ids = [*range(-3, 20), None]
    result_df = documents(spark, [(doc_id, "") for doc_id in ids]).select(
        "doc_id", in_fold(1, 5)
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1)
            for doc_id in ids
        ],
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(1000)]
    )
    labels = [(doc_id, "rare" if doc_id < 40 else "common") for doc_id in range(1000)]
    return docs_df, create_literal_df(spark, labels, "doc_id bigint, label string")


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(labelled):
    docs_df, labels_df = labelled
    assert (
        sample_training_data(docs_df, labels_df, max_rows=50, max_bytes=205).count()
        == 20
    )
    sample = sample_training_data(
        docs_df, labels_df, max_rows=50, max_bytes=10_000
    ).collect()
    assert len(sample) == 50
    assert_same_rows(
        sample_training_data(
            docs_df.repartition(7), labels_df, max_rows=50, max_bytes=10_000
        ),
        sample,
    )


def test_balanced_sample_includes_enough_minority_class_rows(labelled):
    sample_df = sample_training_data(
        *labelled, max_rows=50, max_bytes=10_000, balanced=True
    )
    assert min(Counter(row.label for row in sample_df.collect()).values()) >= 15


def test_sample_deduplicates_texts_and_keeps_max_label(spark):
    docs_df = documents(
        spark,
        [
            (1, "same"),
            (1, "same"),
            (2, "same"),
            (3, None),
            (4, "unlabelled"),
            (None, "no id"),
        ],
    )
    labels_df = create_literal_df(
        spark,
        [(1, 0), (2, 1), (3, 0), (3, None), (4, None), (None, 1)],
        "doc_id bigint, label int",
    )
    assert_same_rows(
        sample_training_data(docs_df, labels_df, 10, 100),
        [(1, b"same", 1), (3, b"", 0)],
    )


@pytest.mark.parametrize("most_keys", [0, 10], ids=["shuffled", "broadcast"])
def test_join_texts_with_shuffle_and_broadcast_joins(
    spark, monkeypatch, as_if_large, most_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", most_keys)
    texts_df = documents(spark, [(1, "a"), (1, "b"), (2, "a"), (None, "c")]).select(
        document_key(), "text"
    )
    keys_df = texts_df.where("text = 'c' OR (text = 'a' AND key.id = 1)").select("key")
    assert_same_rows(
        join_texts(keys_df, texts_df).select("key.id", "text"), [(1, "a"), (None, "c")]
    )
