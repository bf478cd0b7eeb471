"""Tests that writes to directory-backed tables are atomic and idempotent per label."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from caremill import storage
from caremill.operators.frames import create_literal_df
from caremill.session import session_settings
from caremill.sinks import table as table_module
from caremill.storage import (
    SHARED_FOLDER_SETTING,
    DocumentLog,
    ScratchSpace,
    materialize,
    materialized,
    get_shared_dir,
    write_new_file,
)
from tests.comparing import assert_same_rows
from tests.shuffles import run_with_shuffle_metrics


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, "key string, value int")


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        warehouse.read("t")


def test_labeled_append_is_idempotent_across_processes(warehouse, rows):
    warehouse.table("t").append(rows(("a", 1)), "monday")
    retried_df = warehouse.table("t").append(rows(("b", 2)), "monday")
    warehouse.table("t").append(rows(("a", 1)))
    assert_same_rows(retried_df, [("a", 1)])
    assert_same_rows(warehouse.read("t"), [("a", 1), ("a", 1)])
    assert (
        warehouse.holds("t", "monday")
        and not warehouse.holds("t", "tuesday")
        and not warehouse.holds("t", None)
    )


def test_failed_write_commits_nothing_and_label_can_be_reused(spark, warehouse, rows):
    table = warehouse.table("t")
    table.append(rows(("a", 1)))
    failing_column = (
        when(col("id") == 99, raise_error("lost")).otherwise(1).alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(
            spark.range(100, numPartitions=4).select(
                lit("b").alias("key"), failing_column
            ),
            "monday",
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.append(rows(("b", 2)), "monday")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_replaces_all_rows_with_matching_non_null_keys(
    warehouse, rows, as_if_large
):
    table = warehouse.table("t")
    table.append(rows(*[("hot", 0)] * 40, ("kept", 0), (None, 0)))
    snapshot_df = table.read()
    table.upsert(rows(("hot", 1), ("hot", 2), ("new", 1), (None, 1)), ["key"])
    table.append(rows(("new", 2), ("hot", 3)))
    table.upsert(rows(("new", 3)), ["key"])
    expected = [
        ("hot", 1),
        ("hot", 2),
        ("hot", 3),
        ("kept", 0),
        ("new", 3),
        (None, 0),
        (None, 1),
    ]
    assert_same_rows(table.read(), expected)
    assert snapshot_df.count() == 42
    table.compact()
    assert_same_rows(table.read(), expected)


def test_upsert_compaction_preserves_labels(warehouse, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    table = warehouse.table("t")
    for i in [*range(5), 0]:
        table.upsert(rows(("always", i), (f"only {i}", i)), ["key"], f"batch {i}")
    assert_same_rows(
        table.read(), [("always", 4), *[(f"only {i}", i) for i in range(5)]]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_small_upserts_preserve_base_files_and_keep_storage_bounded(
    spark, warehouse, rows
):
    table = warehouse.table("t", sorted_by="key")
    base_files = set(
        table.append(rows(*[(f"old {i}", -1) for i in range(100)])).inputFiles()
    )
    for i in range(40):
        table.upsert(rows((f"old {i % 10}", i)), ["key"], f"batch {i}")
        table.clean_up()
    assert_same_rows(
        table.read(), [(f"old {i}", 30 + i if i < 10 else -1) for i in range(100)]
    )
    assert base_files <= set(table.read().inputFiles())
    assert (
        len(list(Path(table.path, "data").iterdir()))
        == 1 + 40 // table_module.MAX_PENDING_UPSERTS
    )
    assert table.holds("batch 0") and not table.unused_folders()


def test_clean_up_retains_recent_versions_and_directories_from_other_runs(
    warehouse, rows, monkeypatch
):
    table = warehouse.table("t")
    table.append(rows(("a", 1)))
    monkeypatch.setattr(storage, "_own_folders", set())
    replaced_df = table.overwrite(rows(("a", 2)))
    previous_run_dirs = table.unused_folders()
    table.overwrite(rows(("a", 3)))
    table.clean_up(grace=1)
    assert_same_rows(replaced_df, [("a", 2)])
    table.clean_up()
    assert table.unused_folders() == previous_run_dirs and len(previous_run_dirs) == 1


@pytest.mark.parametrize("most_pushed", [1, 10], ids=["joined", "pushed down"])
def test_read_keys_returns_same_rows_with_join_or_predicate_pushdown(
    warehouse, rows, monkeypatch, capsys, most_pushed
):
    monkeypatch.setattr(table_module, "MAX_PUSHED_KEYS", most_pushed)
    table = warehouse.table("t", sorted_by="key")
    table.append(rows(("c", 1), ("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 2)), ["key"])
    result_df = table.read_keys(rows(("a", 0), ("b", 0), ("absent", 0)).select("key"))
    result_df.explain("formatted")
    assert ("PushedFilters: [In(key" in capsys.readouterr().out) == (most_pushed == 10)
    assert_same_rows(result_df, [("a", 2), ("b", 1)])


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(
    spark, warehouse, rows
):
    table = warehouse.table("t")
    table.append(rows(("a", 1)))
    table.append(
        create_literal_df(spark, [(True, "b")], "`st. q's` boolean, key string")
    )
    assert_same_rows(table.read(), [("a", 1, None), ("b", None, True)])
    assert table.column_origins() == {"key": 1, "value": 1, "st. q's": 2}
    with pytest.raises(TypeError, match="value .* is int, not string"):
        table.append(create_literal_df(spark, [("1",)], "value string"))


def test_document_log_reads_entries_from_other_writers_and_ignores_drafts(
    spark, tmp_path
):
    reader = DocumentLog(spark, str(tmp_path))
    assert reader.read() == []
    (tmp_path / "draft-left-behind").write_text("{")
    DocumentLog(spark, str(tmp_path)).add({"name": "é"})
    reader.add({"name": "second"})
    assert DocumentLog(spark, str(tmp_path)).read() == [
        {"name": "é"},
        {"name": "second"},
    ]


def test_write_new_file_does_not_overwrite_existing_file(spark, tmp_path):
    write_new_file(spark, str(tmp_path / "page"), "first")
    with pytest.raises(Exception, match="already exists"):
        write_new_file(spark, str(tmp_path / "page"), "second")
    assert (tmp_path / "page").read_text() == "first"


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        urlparse(file).path.startswith(urlparse(get_shared_dir(spark)).path)
        for file in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])


def test_materialized_context_deletes_files_on_exception(spark):
    with pytest.raises(KeyError), materialized(
        spark, spark.range(3)
    ) as materialized_df:
        files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
        assert_same_rows(materialized_df, [(0,), (1,), (2,)])
        raise KeyError
    assert files and not any(file.exists() for file in files)


def test_scratch_space_deletes_intermediate_tables_and_keeps_result(spark):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    with ScratchSpace(spark) as scratch:
        released_df = scratch.save(spark.range(2))
        intermediate_df = scratch.save(spark.range(3))
        scratch.release(released_df)
        result_df = scratch.keep(intermediate_df.distinct())
        assert files_exist(intermediate_df) and not files_exist(released_df)
    assert not files_exist(intermediate_df) and result_df.count() == 3


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(cluster_session)
    cluster_session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"


def test_session_settings_are_restored_on_exception(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.test.x": "y"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.test.x", None),
    ) == ("8", None)


def test_read_after_upsert_shuffles_only_replaced_rows(spark, warehouse, rows):
    table = warehouse.table("t")
    unchanged_rows = [(None, 0), *[(f"k{n}", n) for n in range(2000)]]
    table.append(rows(("a", 1), ("a", 1), *unchanged_rows))
    table.upsert(rows(("a", 2), (None, 2)), ["key"])
    result_df, shuffle_counts = run_with_shuffle_metrics(
        spark, lambda: materialize(table.read())
    )
    assert_same_rows(result_df, [("a", 2), (None, 2), *unchanged_rows])
    assert sum(shuffle_counts) < 50
