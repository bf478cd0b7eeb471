"""Shared storage utilities for scratch directories, intermediate tables and small JSON documents.

All I/O goes through the session's Hadoop FileSystem API, so paths can point to any storage that
Spark itself can read.
"""

from __future__ import annotations

import io
import json
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from pathlib import Path
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from caremill.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Shuffle files are never reused once a table is materialized, so clean them up without waiting for GC.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_LIBRARY_ARCHIVE = "caremill-library.zip"

# Directories created by this run. These are the only ones it is allowed to delete.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_new_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file. Raises ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}.")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. If neither is set, local mode uses a
    temporary directory that is deleted on application exit; other modes raise ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="caremill-")).as_uri()
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_unique_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory at ``prefix`` plus a unique suffix, and return its path."""
    path = f"{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    _own_folders.add(path)
    return path


def remove_dir_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a directory if ``create_unique_dir`` created it in this run. No-op for any other path."""
    if path in _own_folders:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _own_folders.discard(path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a uniquely named directory on shared storage that is deleted on application exit."""
    path = create_unique_dir(spark, f"{get_shared_dir(spark)}/caremill-")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back.

    This truncates the lineage, survives executor loss, and gives the join planner accurate size statistics.
    """
    return _write_and_reload(
        rows.sparkSession, rows, create_scratch_dir(rows.sparkSession)
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits. Intended for long-running jobs."""
    with ScratchSpace(spark) as scratch:
        yield scratch.save(rows)


class ScratchSpace:
    """Manages the intermediate tables of a multi-step job while minimizing disk usage.

    Tables use stronger compression than ``materialize``, and their shuffle files are cleaned up
    immediately. Exiting the ``with`` block deletes all saved tables that have not been released.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is deleted on release or when the context exits."""
        scratch_dir = create_scratch_dir(self._spark)
        table = self._write(rows, scratch_dir)
        self._folders[table] = scratch_dir
        return table

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the job's result as a table that is retained until the application exits."""
        return self._write(rows, create_scratch_dir(self._spark))

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``."""
        for table in tables:
            remove_dir_if_owned(self._spark, self._folders.pop(table))

    def _write(self, rows: DataFrame, folder: str) -> DataFrame:
        with session_settings(rows.sparkSession, _DROP_SHUFFLES):
            return _write_and_reload(self._spark, rows, folder, "zstd")


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.options(**_NO_SUCCESS_FILE).parquet(
        f"{folder}/rows", compression=compression
    )
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once so that their Python workers can import it.

    No-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_dir(spark)}/{_LIBRARY_ARCHIVE}"
    write_new_file(spark, path, buffer.getvalue())
    fs, hadoop_path = _get_fs_and_path(spark, path)
    sc.addPyFile(fs.makeQualified(hadoop_path).toString())


class DocumentLog:
    """An append-only log of numbered JSON documents in a directory, each immutable and committed atomically.

    Supports a single writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._documents: list[dict[str, Any]] = []

    def read(self) -> list[dict[str, Any]]:
        """Return all documents, oldest first, fetching only those that are not yet cached."""
        with suppress(FileNotFoundError):
            while True:
                self._documents.append(
                    read_json_document(self._spark, self._next_path())
                )
        return list(self._documents)

    def add(self, document: dict[str, Any]) -> None:
        """Commit ``document`` under the next sequence number by writing a temporary file and renaming it."""
        self.read()
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_new_file(self._spark, temp_path, json.dumps(document, indent=1))
        fs, target_path = _get_fs_and_path(self._spark, self._next_path())
        if fs.exists(target_path) or not fs.rename(
            _get_fs_and_path(self._spark, temp_path)[1], target_path
        ):
            raise FileExistsError(f"Another writer has published {self._next_path()}.")
        self._documents.append(document)

    def _next_path(self) -> str:
        return f"{self._folder}/{len(self._documents):08d}.json"
