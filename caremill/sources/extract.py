"""Extract step of the daily job: reads each of the six sources in its delivery format."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit

from caremill.functions.aggregates import total
from caremill.functions.names import named
from caremill.operators.frames import inline_records, union_by_name
from caremill.session import run_concurrently
from caremill.sinks.warehouse import Warehouse
from caremill.sources import schemas
from caremill.sources.delimited import parse_csv
from caremill.sources.deliveries import REJECTED_WORKBOOKS_TABLE, read_whole_files
from caremill.sources.tables import Sources
from caremill.sources.workbooks import (
    get_accepted_rows,
    parse_workbooks,
    rejected_workbooks,
)
from caremill.storage import materialize, path_exists

log = logging.getLogger(__name__)

CSV_SOURCES = ("patients", "patient_gender", "symptoms", "medications")
# Maps each source to the quarantine table for its unreadable input.
QUARANTINE_TABLES = {
    **{name: f"unreadable_{name}_lines" for name in CSV_SOURCES},
    "conditions": REJECTED_WORKBOOKS_TABLE,
}


class SourcePaths(NamedTuple):
    """Input paths for a daily delivery. Each is a file, directory or glob.

    The first four are CSV and ``encounters`` is Parquet. ``conditions`` points to Excel workbooks or,
    if it ends in ``.parquet``, a table that bundles many of them as ``file_id`` and ``content``.
    """

    patients: str
    patient_gender: str
    symptoms: str
    medications: str
    conditions: str
    encounters: str

    @classmethod
    def in_folder(cls, base_dir: str) -> SourcePaths:
        """Build paths for the default layout: one directory with an entry named after each source."""
        return cls(
            **{name: f"{base_dir}/{name}.csv" for name in CSV_SOURCES},
            conditions=f"{base_dir}/conditions.xlsx",
            encounters=f"{base_dir}/encounters.parquet",
        )


class Delivery(NamedTuple):
    """The six parsed sources, plus the ``rejected`` lines or workbooks of each source that has any."""

    sources: Sources
    rejected: dict[str, DataFrame]

    def set_aside(
        self, warehouse: Warehouse, label: str | None = None
    ) -> dict[str, int]:
        """Write rejected input to the quarantine tables and return the rejected count per source."""
        counts = {}
        for name, rejected_df in self.rejected.items():
            table = warehouse.quarantine(QUARANTINE_TABLES[name])
            counts[name] = table.append(rejected_df, label).count()
            log.warning(
                "%s: %d lines or workbooks cannot be read, see %s",
                name,
                counts[name],
                table.path,
            )
        return counts

    def lost_sources(self) -> list[str]:
        """Return the names of sources that have rejected input and no valid rows."""
        return [name for name in self.rejected if getattr(self.sources, name).isEmpty()]


def read_delivery(spark: SparkSession, paths: SourcePaths) -> Delivery:
    """Parse the six sources. Raises ``FileNotFoundError`` listing all missing sources before reading any."""
    paths_by_source = paths._asdict()
    missing_sources = [
        f"{name} ({path})"
        for name, path in paths_by_source.items()
        if not path_exists(spark, path)
    ]
    if missing_sources:
        raise FileNotFoundError(
            f"The delivery lacks these sources: {', '.join(missing_sources)}"
        )

    def read_source(name: str) -> tuple[DataFrame, DataFrame | None]:
        if name == "encounters":
            return _read_encounters(spark, paths.encounters), None
        if name == "conditions":
            valid_df, rejected_df = _read_conditions(spark, paths.conditions)
        else:
            valid_df, rejected_df = parse_csv(
                spark, paths_by_source[name], schemas.SOURCE_SCHEMAS[name]
            )
        return valid_df, None if rejected_df.isEmpty() else rejected_df

    source_dfs, rejected_dfs = zip(
        *run_concurrently(spark, read_source, Sources._fields)
    )
    rejected_by_source = {
        name: df for name, df in zip(Sources._fields, rejected_dfs) if df is not None
    }
    return Delivery(Sources(*source_dfs), rejected_by_source)


def extract(
    spark: SparkSession,
    paths: SourcePaths,
    warehouse: Warehouse,
    label: str | None = None,
) -> Sources:
    """Read the six sources, quarantining malformed lines and unreadable workbooks."""
    delivery = read_delivery(spark, paths)
    delivery.set_aside(warehouse, label)
    return delivery.sources


def _read_conditions(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    is_parquet = path.rstrip("/").endswith(".parquet")
    workbooks_df = (
        spark.read.parquet(path) if is_parquet else read_whole_files(spark, path)
    )
    parsed_df = materialize(parse_workbooks(workbooks_df, schemas.CONDITIONS))
    return get_accepted_rows(parsed_df).select(
        *schemas.CONDITIONS.names
    ), rejected_workbooks(parsed_df)


def _read_encounters(spark: SparkSession, path: str) -> DataFrame:
    """Read encounters from Parquet, preserving the data types and lowercasing the column names."""
    df = spark.read.parquet(path)
    return df.toDF(*map(str.lower, df.columns))


def compute_control_totals(sources: Sources) -> DataFrame:
    """Compute row, null and character counts per column for reconciliation against the source data."""
    return union_by_name(
        _compute_column_totals(name, df) for name, df in sources.by_name().items()
    )


def _compute_column_totals(source_name: str, df: DataFrame) -> DataFrame:
    return df.select(
        inline_records(
            {
                "source": source_name,
                "column_name": column,
                "row_count": count("*"),
                "null_count": count("*") - count(named(column)),
                "char_count": (
                    total(length(named(column)))
                    if dtype == "string"
                    else lit(None).cast("long")
                ),
            }
            for column, dtype in df.dtypes
        )
    )
