"""Erasure of patient data from a warehouse, for example when its retention period expires."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from caremill.functions.names import patient_key
from caremill.functions.times import parse_date
from caremill.plans.daily import LOAD_ORDER, table_totals
from caremill.quality.store import QualityStore
from caremill.quality.suites import PATIENT_SUITE
from caremill.session import run_concurrently
from caremill.sinks.warehouse import QUALITY_SCHEMA, Warehouse
from caremill.storage import materialize, materialized

ERASURES_TABLE = "erasures"


class CopiesRemain(Exception):
    """The rows were deleted from the tables, but unused ``folders`` from earlier runs may still contain them."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            "The rows are erased. To finish, remove these unused folders:\n"
            + "\n".join(folders)
        )
        self.folders = folders


def find_patients_past_retention(patients: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the ids of standardized patients whose latest valid death date is before ``cutoff_date``."""
    death_dates = patients.groupBy("patient_id").agg(
        F.max(parse_date("death_date")).alias("death")
    )
    return death_dates.where(col("death") < cutoff_date).select("patient_id")


def erase_patients(warehouse: Warehouse, patients: DataFrame) -> DataFrame:
    """Delete the given ``patient_id``s from the six daily tables and the patient suite's offending rows.

    Returns an audit summary, also appended to ``quality/erasures``, with each table's row counts
    before and after and its erased and remaining patient counts. Ids match case-insensitively, and
    null ids are ignored. The patients table is processed last, so a retry finds the same patients.

    Superseded copies written by this run are removed. Folders from other runs never are; if any
    remain, ``CopiesRemain`` is raised with their paths after all other work is done.
    """
    tables = {name: warehouse.table(name) for name in LOAD_ORDER}
    offending_rows_table = QualityStore(warehouse).offending_rows(PATIENT_SUITE.name)
    patients_table, *other_tables = *tables.values(), *(
        [offending_rows_table] if offending_rows_table.exists() else []
    )

    def compute_totals() -> DataFrame:
        return table_totals(
            {name: table.read() for name, table in tables.items()}
        ).drop("null_patient_rows")

    totals_before = materialize(
        compute_totals().toDF("table_name", "rows_before", "patients_before")
    )
    with materialized(
        warehouse.spark, patients.select(patient_key("patient_id")).dropna().distinct()
    ) as ids_to_erase:
        run_concurrently(
            warehouse.spark, lambda table: table.delete(ids_to_erase), other_tables
        )
        patients_table.delete(ids_to_erase)
    audit = totals_before.join(compute_totals(), "table_name").select(
        "table_name",
        "rows_before",
        col("row_count").alias("rows_after"),
        (col("patients_before") - col("patient_count")).alias("erased_patients"),
        "patient_count",
        current_timestamp().alias("erased_at"),
    )
    stored_audit = warehouse.table(ERASURES_TABLE, QUALITY_SCHEMA).append(audit)

    for table in (patients_table, *other_tables):
        table.clean_up()
    if unused_folders := [
        folder
        for table in (patients_table, *other_tables)
        for folder in table.unused_folders()
    ]:
        raise CopiesRemain(unused_folders)
    return stored_audit.drop("erased_at")
