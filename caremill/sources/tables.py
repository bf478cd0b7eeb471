"""Readers for the raw input tables, stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caremill.sources.schemas import TABLE_SCHEMAS


class Sources(NamedTuple):
    """The six raw inputs of the daily job."""

    patients: DataFrame
    patient_gender: DataFrame
    symptoms: DataFrame
    medications: DataFrame
    conditions: DataFrame
    encounters: DataFrame

    def by_name(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested sources keyed by name, or all six if no names are given."""
        return {name: getattr(self, name) for name in names or self._fields}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its explicit schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read all six inputs of the daily job."""
    return Sources(*read_tables(spark, data_dir, *Sources._fields))
