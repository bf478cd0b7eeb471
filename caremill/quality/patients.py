"""Patient suite validation: pre-load reports, a quality gate for loading, and daily batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lag,
    lit,
    regexp_extract,
    replace,
)

from caremill.functions.names import named, patient_key
from caremill.operators.frames import union_by_name
from caremill.plans.standardize import RAW_PATIENT_RENAMES, standardize_patients
from caremill.quality.checks import run_checks, with_failures
from caremill.quality.report import get_top_unexpected_values, publish_report
from caremill.quality.store import CheckRun, QualityStore
from caremill.quality.stored_suites import run_suites
from caremill.quality.suites import PATIENT_SUITE, Suite
from caremill.sinks.warehouse import Warehouse
from caremill.sources import schemas
from caremill.sources.tables import read_table
from caremill.storage import materialize

_CHECKED_COLUMNS = ["patient_id", "social_security_number", "passport_number"]


def check_patients(
    patients: DataFrame,
    store: QualityStore,
    label: str | None = None,
    keep_rows: bool = False,
) -> CheckRun:
    """Run the stored patient suite on standardized patients and save the results. Failed checks do not raise."""
    return store.run(
        store.saved_or(PATIENT_SUITE).name,
        patients,
        RAW_PATIENT_RENAMES,
        label,
        keep_rows,
    )


def passes_checks(patients: DataFrame, suite: Suite = PATIENT_SUITE) -> bool:
    """Return whether the standardized patients pass every check, without saving results."""
    return (
        run_checks(patients, suite.checks, RAW_PATIENT_RENAMES)
        .where(~col("success"))
        .isEmpty()
    )


def run_patient_suites(patients: DataFrame, suites: DataFrame) -> DataFrame:
    """Run stored suites on standardized patients. Checks that do not use a raw column name report an error."""
    raw_columns = [
        named(RAW_PATIENT_RENAMES.get(name, name)).alias(name)
        for name in schemas.PATIENTS.names
    ]
    return run_suites(suites, {"patients": patients.select(*raw_columns)})


def load_valid_patients(
    patients: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Append the standardized patients that pass every check, and quarantine the rest.

    Quarantined rows list their failed check numbers in ``failed_checks``, such as ``'3,4'``.
    """
    failed_checks = concat_ws(",", col("failures.check_no").cast("array<string>"))
    flagged_df = with_failures(patients, PATIENT_SUITE.checks, RAW_PATIENT_RENAMES)
    checked_df = materialize(
        flagged_df.withColumn("failed_checks", failed_checks).drop("failures")
    )
    is_valid = col("failed_checks") == ""
    warehouse.quarantine("patients").append(checked_df.where(~is_valid), label)
    warehouse.append(
        "patients", checked_df.where(is_valid).drop("failed_checks"), label
    )


def check_daily_batches(updates: DataFrame, store: QualityStore) -> None:
    """Validate patient updates per extract date, in a single pass over all dates.

    Run names use midnight of the extract date, so rerunning a date replaces its previous results.
    """
    extract_date = replace(col("extracted_at").cast("date").cast("string"), lit("-"))
    run_name = concat(extract_date, lit(f"-000000-{PATIENT_SUITE.name}")).alias(
        "run_name"
    )
    records = updates.select(
        run_name, "update_id", patient_key("patient_id"), "ssn", "passport"
    ).distinct()
    store.results.upsert(
        run_checks(records, PATIENT_SUITE.checks, by=["run_name"]), ["run_name"]
    )


def compare_runs(
    store: QualityStore, suite_name: str = PATIENT_SUITE.name
) -> DataFrame:
    """Return a suite's stored results, with each check's unexpected count from the previous run."""
    # Each window partition holds one row per run.
    run_window = Window.partitionBy("check_no").orderBy("run_name")
    matches_suite = regexp_extract("run_name", r"\A[0-9]+-[0-9]+-(.*)", 1) == suite_name
    results = store.results.read().where(matches_suite)
    return results.select(
        "run_name",
        "check_no",
        "element_count",
        "unexpected_count",
        "success",
        lag("unexpected_count").over(run_window).alias("previous_unexpected_count"),
    )


def patients_quality_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Run the patient suite and store one result per check."""
    store = QualityStore(Warehouse(spark, output_dir))
    return check_patients(standardize_patients(spark, data_dir), store, label).results


def patients_unexpected_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Run the patient suite and return the patients that fail each check, with the unexpected value."""
    patients = materialize(
        standardize_patients(spark, data_dir).select(
            *_CHECKED_COLUMNS, "first_name", "last_name"
        )
    )
    run = check_patients(
        patients, QualityStore(Warehouse(spark, output_dir)), label, keep_rows=True
    )
    return run.offending.select(
        "check_no", "unexpected_value", "patient_id", "first_name", "last_name"
    )


def patients_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Run the patient suite, publish its HTML report, and return the most frequent unexpected values per check."""
    store = QualityStore(Warehouse(spark, output_dir))
    patients = materialize(
        standardize_patients(spark, data_dir).select(*_CHECKED_COLUMNS)
    )
    run = check_patients(patients, store, label, keep_rows=True)
    top_values = materialize(get_top_unexpected_values(run.offending))
    publish_report(store, run.name, run.results, top_values)
    return top_values


def patients_gated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Load only valid patients, and report whether each row was loaded or quarantined."""
    warehouse = Warehouse(spark, output_dir)
    load_valid_patients(standardize_patients(spark, data_dir), warehouse, label)
    loaded = warehouse.read("patients").withColumns(
        {"failed_checks": lit(""), "destination": lit("loaded")}
    )
    quarantined = (
        warehouse.quarantine("patients")
        .read()
        .withColumn("destination", lit("quarantined"))
    )
    return union_by_name([loaded, quarantined]).select(
        *_CHECKED_COLUMNS, "failed_checks", "destination"
    )


def validation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the daily patient batches and return their results over time."""
    store = QualityStore(Warehouse(spark, output_dir))
    check_daily_batches(read_table(spark, data_dir, "patient_updates"), store)
    return compare_runs(store)
