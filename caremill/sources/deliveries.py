"""Jobs that ingest delivered files and quarantine invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caremill.sinks.warehouse import Warehouse
from caremill.sources import schemas
from caremill.sources.delimited import parse_csv_files
from caremill.sources.tables import read_table
from caremill.sources.workbooks import (
    get_accepted_rows,
    parse_workbooks,
    rejected_workbooks,
)
from caremill.storage import materialize

REJECTED_WORKBOOKS_TABLE = "rejected_workbooks"
MALFORMED_LINES_TABLE = "malformed_medication_lines"


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one row per file: ``file_id`` (its path) and binary ``content``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("path").alias("file_id"), "content")
    )


def ingest_conditions(
    workbooks_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Parse diagnoses from the workbooks, quarantining unreadable workbooks with a rejection reason."""
    parsed_df = materialize(parse_workbooks(workbooks_df, schemas.CONDITIONS))
    warehouse.quarantine(REJECTED_WORKBOOKS_TABLE).append(
        rejected_workbooks(parsed_df), label
    )
    return get_accepted_rows(parsed_df)


def ingest_medications(
    files_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Return all parsed lines with a ``malformed`` flag, and quarantine the raw text of malformed lines."""
    lines_df = materialize(parse_csv_files(files_df, schemas.MEDICATIONS.names))
    malformed_df = lines_df.where("malformed").select("file_id", "line_no", "raw_line")
    warehouse.quarantine(MALFORMED_LINES_TABLE).append(malformed_df, label)
    return lines_df.drop("raw_line")


def read_condition_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Read the diagnoses from all delivered workbooks into one typed DataFrame."""
    return ingest_conditions(
        read_table(spark, data_dir, "condition_workbooks"),
        Warehouse(spark, output_dir),
        label,
    )


def read_medication_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Read all delivered medication files into one DataFrame of strings, using each file's own header."""
    return ingest_medications(
        read_table(spark, data_dir, "medication_files"),
        Warehouse(spark, output_dir),
        label,
    )
