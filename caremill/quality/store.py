"""Storage for check suites, validation results, unexpected rows and HTML reports."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caremill.functions.names import named
from caremill.quality.checks import Renames, run_checks, find_unexpected_rows
from caremill.quality.suites import Suite
from caremill.sinks.table import Table
from caremill.sinks.warehouse import QUALITY_SCHEMA, Warehouse
from caremill.storage import DocumentLog, write_new_file

# A run name is the start time in this format, followed by the suite name.
RUN_TIME_FORMAT = "%Y%m%d-%H%M%S"


def make_run_name(suite_name: str, started_at: datetime | None = None) -> str:
    """Build a run name from the suite name and ``started_at``, which defaults to the current UTC time."""
    return f"{(started_at or datetime.now(timezone.utc)).strftime(RUN_TIME_FORMAT)}-{suite_name}"


class CheckRun(NamedTuple):
    """Stored output of a suite run: one result per check and, optionally, the unexpected rows."""

    name: str
    results: DataFrame
    offending: DataFrame | None

    def passed(self) -> bool:
        """Return whether every check succeeded."""
        return self.results.where(~col("success")).isEmpty()


class QualityStore:
    """Read and write access to a warehouse's ``quality`` schema."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.results = warehouse.table("results", QUALITY_SCHEMA)
        self.stored_suite_results = warehouse.table(
            "stored_suite_results", QUALITY_SCHEMA
        )

    def save_suite(self, suite: Suite) -> None:
        """Save a suite as a JSON document, superseding any previous version with the same name."""
        versions = self._versions(suite.name)
        if versions.read()[-1:] != [suite.to_document()]:
            versions.add(suite.to_document())

    def document(self, name: str) -> dict[str, Any] | None:
        """Return the latest JSON document saved under ``name``, or ``None``."""
        documents = self._versions(name).read()
        return documents[-1] if documents else None

    def load_suite(self, name: str) -> Suite:
        """Load the latest version of the suite saved under ``name``."""
        document = self.document(name)
        if document is None:
            raise KeyError(f"No suite named {name} has been saved.")
        return Suite.from_document(document)

    def saved_or(self, default: Suite) -> Suite:
        """Load the suite named ``default.name``, saving ``default`` first if missing. Existing edits are preserved."""
        if self.document(default.name) is None:
            self.save_suite(default)
        return self.load_suite(default.name)

    def keep_suite_results(
        self, results: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append the results of stored suites under a new run name, and return the persisted rows."""
        run_results = results.withColumn(
            "run_name", lit(make_run_name("stored_suites"))
        )
        return self.stored_suite_results.append(run_results, label).drop("run_name")

    def offending_rows(self, suite_name: str) -> Table:
        """Return the table of rows that failed a suite's checks."""
        return self._warehouse.table(
            f"offending_rows/{quote(suite_name, safe='')}", QUALITY_SCHEMA
        )

    def run(
        self,
        suite_name: str,
        df: DataFrame,
        renames: Renames = None,
        label: str | None = None,
        keep_rows: bool = False,
    ) -> CheckRun:
        """Run a saved suite and append its results. If ``keep_rows`` is set, also store every failing row.

        Results are written last, so a ``label`` in the results table means the whole run completed.
        """
        checks = self.load_suite(suite_name).checks
        run_name = make_run_name(suite_name)
        run_name_col = lit(run_name).alias("run_name")
        stored_unexpected_df = None
        if keep_rows:
            # Cast to string and lowercase column names so one suite can serve raw and standardized tables.
            string_cols = [
                named(column).cast("string").alias(column.lower())
                for column in df.columns
            ]
            unexpected_df = find_unexpected_rows(df, checks, renames).select(
                run_name_col, "check_no", "unexpected_value", *string_cols
            )
            stored_unexpected_df = self.offending_rows(suite_name).append(
                unexpected_df, label
            )
        results = self.results.append(
            run_checks(df, checks, renames).select(run_name_col, "*"), label
        )
        return CheckRun(run_name, results, stored_unexpected_df)

    def save_page(self, run_name: str, page: str) -> str:
        """Write a run's HTML report to a new file and return its path."""
        filename = f"{quote(run_name, safe='')}-{uuid.uuid4().hex[:8]}.html"
        path = f"{self._warehouse.root}/{QUALITY_SCHEMA}/pages/{filename}"
        write_new_file(self.spark, path, page)
        return path

    def _versions(self, name: str) -> DocumentLog:
        suite_dir = (
            f"{self._warehouse.root}/{QUALITY_SCHEMA}/suites/{quote(name, safe='')}"
        )
        return DocumentLog(self.spark, suite_dir)
