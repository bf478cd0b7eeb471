"""A Parquet table with atomic writes, backed by a commit log.

Each write goes to its own directory and is committed by a log entry that references that directory.
Readers resolve files through the log, so they never see failed or in-progress writes. Data files are
immutable, so an existing DataFrame keeps reading its snapshot until those files are cleaned up.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from caremill.operators.frames import union_by_name
from caremill.operators.joins import lookup_join, split_by_bloom_filter
from caremill.storage import (
    DocumentLog,
    list_dir,
    create_unique_dir,
    path_exists,
    remove_dir_if_owned,
)

# Upserts are merged on read and compacted in tiers: this many consecutive upserts at one level become
# one at the next level. Each row is thus rewritten only a few times, and the base commit never is.
MAX_PENDING_UPSERTS = 8
# Upsert count that triggers a full compaction. Only reached when interleaved appends block tiered compaction.
MAX_UNFOLDED_UPSERTS = 64
# Maximum number of keys pushed down to the Parquet reader, which uses them to skip pages.
MAX_PUSHED_KEYS = 200

_Commit = dict[str, Any]


class Table:
    """A Parquet table at ``path``. Supports only one writer at a time.

    A write may have a ``label``, such as a run date or batch number, that acts as an idempotency key:
    writing an already committed label is a no-op, which makes retries safe. Writes may add columns;
    columns are matched by name, and those missing from a write are read as null.

    If ``sorted_by`` is set, each file is sorted by that column, which speeds up ``read_keys``.
    """

    def __init__(
        self, spark: SparkSession, path: str, sorted_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._sorted_by = sorted_by
        self._log = DocumentLog(spark, f"{path}/_log")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._log.read())

    def holds(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def written(self, label: str | None) -> DataFrame | None:
        """Return the rows committed with this label, or None if there is no such commit.

        Falls back to the full table if the commit's files have been cleaned up.
        """
        commit = self._labelled(label)
        return None if commit is None else self._rows_of(commit)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return a DataFrame over the written files, which is cheap to reuse."""
        return self._rows_of(self._write(rows, "append", label))

    def overwrite(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data."""
        return self._rows_of(self._write(rows, "overwrite", label))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``keys``. Null keys never match.

        Only ``rows`` are written, so the cost scales with the size of the change rather than the table.
        """
        pending_upsert_keys = [
            commit["keys"]
            for commit in self._live_commits()
            if commit["mode"] == "upsert"
        ]
        if pending_upsert_keys and (
            pending_upsert_keys[0] != list(keys)
            or len(pending_upsert_keys) >= MAX_UNFOLDED_UPSERTS
        ):
            self.compact()
        self._write(rows, "upsert", label, keys)
        while to_compact := self._run_to_fold():
            self._write(
                self._merge(to_compact),
                "upsert",
                None,
                keys,
                level=to_compact[0].get("level", 0) + 1,
                folds=len(to_compact),
            )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows matching the distinct ``keys`` by rewriting the table. No-op if no active file has a match."""
        if not lookup_join(
            self._scan(self._current()), keys, keys.columns, "left_semi"
        ).isEmpty():
            current_df = self.read()
            self.overwrite(
                lookup_join(current_df, keys, keys.columns, "left_anti").to(
                    current_df.schema
                )
            )

    def compact(self) -> None:
        """Rewrite the table into a single directory so that reads need no merge."""
        self.overwrite(self.read())

    def clean_up(self, grace: int = 0) -> None:
        """Delete directories written by this run that were superseded more than ``grace`` commits ago.

        This invalidates DataFrames over those snapshots. Directories from earlier runs are never deleted.
        """
        commits = self._log.read()
        old_commits = commits[: max(len(commits) - grace, 0)]
        for data_dir in {commit["folder"] for commit in old_commits} - {
            commit["folder"] for commit in _get_active_commits(old_commits)
        }:
            remove_dir_if_owned(self.spark, f"{self.path}/{data_dir}")

    def unused_folders(self) -> list[str]:
        """List orphaned directories from superseded or failed writes so that their owner can delete them."""
        active_dirs = {commit["folder"] for commit in self._live_commits()}
        data_dirs = [
            f"data/{name}" for name in list_dir(self.spark, f"{self.path}/data")
        ]
        return [
            f"{self.path}/{data_dir}"
            for data_dir in data_dirs
            if data_dir not in active_dirs
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merge(self._current())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, a single-column DataFrame of distinct values."""
        (key_col,) = keys.columns
        key_values = [value for (value,) in keys.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= MAX_PUSHED_KEYS:
            return self.read().where(col(key_col).isin(key_values))
        return lookup_join(self.read(), keys, [key_col], "left_semi")

    def column_origins(self) -> dict[str, int]:
        """Return the 1-based version of the commit that added each column."""
        column_versions: dict[str, int] = {}
        for version, commit in enumerate(self._log.read(), start=1):
            column_versions = {
                name: column_versions.get(name, version)
                for name in self._schema(commit).names
            }
        return column_versions

    def _merge(self, commits: Sequence[_Commit]) -> DataFrame:
        upsert_indices = [
            i for i, commit in enumerate(commits) if i and commit["mode"] == "upsert"
        ]
        if not upsert_indices:
            return self._scan(commits)
        keys = commits[upsert_indices[0]]["keys"]
        versioned_df = union_by_name(
            self._scan(commits[start:end]).withColumn("_written", lit(start))
            for start, end in zip([0, *upsert_indices], [*upsert_indices, len(commits)])
        )
        upsert_keys_df = union_by_name(
            self._scan([commits[i]]).select(*keys, lit(i).alias("_replaced"))
            for i in upsert_indices
        )
        latest_versions_df = upsert_keys_df.groupBy(*keys).agg(
            F.max("_replaced").alias("_replaced")
        )
        is_latest = col("_written") == upsert_indices[-1]
        candidates_df, unmatched_df = split_by_bloom_filter(
            versioned_df.where(~is_latest), upsert_keys_df, keys
        )
        is_current = coalesce("_replaced", lit(0)) <= col("_written")
        current_df = lookup_join(candidates_df, latest_versions_df, keys).where(
            is_current
        )
        return union_by_name(
            [unmatched_df, current_df, versioned_df.where(is_latest)]
        ).to(self._schema(commits[-1]))

    def _labelled(self, label: str | None) -> _Commit | None:
        return next(
            (
                commit
                for commit in self._log.read()
                if label is not None and commit["label"] == label
            ),
            None,
        )

    def _live_commits(self) -> list[_Commit]:
        return _get_active_commits(self._log.read())

    def _current(self) -> list[_Commit]:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self._live_commits()

    def _run_to_fold(self) -> list[_Commit]:
        recent_commits = self._live_commits()[1:][-MAX_PENDING_UPSERTS:]
        levels = [
            commit.get("level", 0)
            for commit in recent_commits
            if commit["mode"] == "upsert"
        ]
        return (
            recent_commits
            if len(levels) == MAX_PENDING_UPSERTS and len(set(levels)) == 1
            else []
        )

    def _rows_of(self, commit: _Commit) -> DataFrame:
        files_exist = commit in self._live_commits() or path_exists(
            self.spark, f"{self.path}/{commit['folder']}"
        )
        return self._scan([commit]) if files_exist else self.read()

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        data_dirs = [f"{self.path}/{commit['folder']}" for commit in commits]
        return self.spark.read.schema(self._schema(commits[-1])).parquet(*data_dirs)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        keys: Sequence[str] = (),
        **compaction_info: int,
    ) -> _Commit:
        if existing_commit := self._labelled(label):
            return existing_commit
        commits = self._log.read()
        existing_schema = (
            self._schema(commits[-1])
            if commits and mode != "overwrite"
            else StructType()
        )
        merged_schema = self._widened(existing_schema, rows.schema.toNullable())
        data_dir = create_unique_dir(self.spark, f"{self.path}/data/")
        (
            rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        ).write.parquet(data_dir, mode="append")
        commit = {
            "mode": mode,
            "label": label,
            "keys": list(keys),
            "folder": data_dir.removeprefix(f"{self.path}/"),
            "schema": merged_schema.jsonValue(),
            **compaction_info,
        }
        self._publish(commit)
        return commit

    def _publish(self, commit: _Commit) -> None:
        self._log.add(commit)

    def _widened(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        for field in incoming_schema:
            if (
                field.name in existing_schema.names
                and field.dataType != existing_schema[field.name].dataType
            ):
                raise TypeError(
                    f"Column {field.name} of {self.path} is {existing_schema[field.name].dataType.simpleString()}, "
                    f"not {field.dataType.simpleString()}."
                )
        return StructType(
            [
                *existing_schema,
                *(
                    field
                    for field in incoming_schema
                    if field.name not in existing_schema.names
                ),
            ]
        )

    @staticmethod
    def _schema(commit: _Commit) -> StructType:
        return StructType.fromJson(commit["schema"])


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later overwrite or compaction."""
    active_commits: list[_Commit] = []
    for commit in commits:
        num_retained = (
            0
            if commit["mode"] == "overwrite"
            else len(active_commits) - commit.get("folds", 0)
        )
        active_commits[num_retained:] = [commit]
    return active_commits
