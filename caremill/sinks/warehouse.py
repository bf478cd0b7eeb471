"""Warehouse directory layout for job output tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from caremill.sinks.table import Table
from caremill.storage import create_scratch_dir

PRESENTATION_SCHEMA = "presentation_layer"
QUALITY_SCHEMA = "quality"


class Target(Protocol):
    """Load target for the presentation tables: a ``Warehouse`` or a ``Database``."""

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` atomically and return a materialized copy of it. Idempotent per label."""

    def overwrite(
        self, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Like ``append``, but atomically replace all existing rows with ``df``."""

    def holds(self, name: str, label: str | None) -> bool:
        """Return whether a load with this label has been committed to the table."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""


class Warehouse:
    """Tables stored under ``root``, which defaults to a scratch directory removed on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_dir(spark)

    def table(
        self, name: str, schema: str = PRESENTATION_SCHEMA, sorted_by: str | None = None
    ) -> Table:
        """Return a handle to the table ``schema.name``, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{schema}/{name}", sorted_by)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected input."""
        return self.table(name, "quarantine")

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to a presentation table and return the written data. Idempotent per label."""
        return self.table(name).append(df, label)

    def overwrite(
        self, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite a presentation table with ``df`` and return the written data. Idempotent per label."""
        return self.table(name).overwrite(df, label)

    def holds(self, name: str, label: str | None) -> bool:
        """Return whether a load with this label has been committed to a presentation table."""
        return self.table(name).holds(label)

    def read(self, name: str) -> DataFrame:
        """Read a presentation table."""
        return self.table(name).read()
