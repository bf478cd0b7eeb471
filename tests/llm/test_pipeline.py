"""End-to-end tests of the five pipeline stages on a synthetic corpus with one test case per stage."""

import random

import pytest

import corpus_pipeline
from caremill.llm.corpus import read_documents
from caremill.operators.frames import create_literal_df
from caremill.storage import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text
from tests.llm.test_packing import compute_expected_chunks

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = set(range(60))
JUNK, COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, LEAKING, NULL = range(100, 107)


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "made up", text and len(text)) for doc_id, text in texts
    ]
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_literal_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 20)
    clean_rows = [(doc_id, generate_text(rng, 200)) for doc_id in sorted(CLEAN_DOC_IDS)]
    junk_rows = [
        (doc_id, generate_text(rng, 100).upper().replace(" ", "!! "))
        for doc_id in (*range(60, 80), JUNK)
    ]
    injected_rows = [
        *[(COPY, clean_rows[0][1])] * 2,
        (NEAR_COPY, clean_rows[1][1] + " And more."),
        *[
            (doc_id, f"{generate_text(rng, 100)} {doc_id}[{passage}]{doc_id % 10}")
            for doc_id in (QUOTING, ALSO_QUOTING)
        ],
        (LEAKING, f"{generate_text(rng, 100)} {benchmark_text}"),
        (NULL, None),
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOC_IDS), 0) for doc_id in range(20, 80)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean_rows + junk_rows + injected_rows,
        labels,
        [(1, benchmark_text)],
    )


def test_each_stage_removes_its_target_and_preserves_clean_documents(spark, folder):
    stage_dfs = [read_documents(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])

    raw, filtered, deduplicated, trimmed, decontaminated, packed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert filtered.keys() == CLEAN_DOC_IDS | {
        COPY,
        NEAR_COPY,
        QUOTING,
        ALSO_QUOTING,
        LEAKING,
    }
    assert deduplicated.keys() == trimmed.keys() == filtered.keys() - {COPY, NEAR_COPY}
    assert decontaminated.keys() == packed.keys() == trimmed.keys() - {LEAKING}
    assert all(decontaminated[doc_id] == raw[doc_id] for doc_id in CLEAN_DOC_IDS)
    for doc_id in (QUOTING, ALSO_QUOTING):
        text = raw[doc_id].text.partition("[")[0] + str(doc_id % 10)
        assert (decontaminated[doc_id].text, decontaminated[doc_id].n_chars) == (
            text,
            len(text),
        )
    expected_chunks = compute_expected_chunks(
        [(row.doc_id, row.text) for row in decontaminated.values()], 2048
    )
    assert_same_rows(stage_dfs[-1].select("doc_id", "start", "ids"), expected_chunks)
    chunk_columns = ["doc_id", "piece", "length", "ids", "ids_crc32"]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select(chunk_columns),
        stage_dfs[-1].select(chunk_columns),
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
