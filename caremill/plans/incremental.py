"""Incrementally update warehouse tables from new deliveries, writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from caremill.functions.names import named, patient_key
from caremill.operators.duplicates import deduplicate_by_max, find_new_rows
from caremill.operators.frames import inline_records, create_literal_df, union_by_name
from caremill.operators.joins import (
    join_on,
    prefilter_by_keys,
    lookup_join,
    split_by_bloom_filter,
    selective_lookup_join,
)
from caremill.plans import standardize
from caremill.plans.symptoms import (
    PROFILE_KEYS,
    build_symptom_profile,
    build_profile_by_pathology,
)
from caremill.plans.wide import WIDE_TABLE, build_wide_table
from caremill.session import run_concurrently
from caremill.sinks.table import Table
from caremill.sinks.warehouse import Warehouse
from caremill.sources.deliveries import ingest_conditions, ingest_medications
from caremill.sources.tables import read_sources, read_table, read_tables
from caremill.storage import materialize

# Columns that order the updates to a record. The greatest value is the latest version.
VERSION_COLUMNS = {"extracted_at": "timestamp_ntz", "update_id": "bigint"}


def get_latest_updates(updates: DataFrame, id_column: str) -> DataFrame:
    """Return the latest update row for each lowercased id, dropping rows with a null id."""
    valid_updates = updates.dropna(subset=id_column).withColumn(
        id_column, lower(id_column)
    )
    return deduplicate_by_max(valid_updates, [id_column], struct(*VERSION_COLUMNS))


def upsert_records(
    table: Table, records: DataFrame, key: str, label: str | None = None
) -> None:
    """Upsert ``records``, replacing all existing rows for a key only if the incoming version is newer.

    Rows are written with their version and an ``action`` of ``updated`` or ``inserted``. The upsert
    is idempotent: replayed records and late-arriving older versions have no effect.
    """
    if not table.exists():
        table.append(records.withColumn("action", lit("inserted")), label)
        return
    records = materialize(records)
    existing = table.read()
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in VERSION_COLUMNS.items()
        if name not in existing.columns
    }
    version = struct(*VERSION_COLUMNS)
    existing_version = col("_held")
    candidates, _ = split_by_bloom_filter(
        existing.withColumns(missing_columns), records, [key]
    )
    max_versions = (
        lookup_join(candidates, records.select(key).distinct(), [key], "left_semi")
        .groupBy(key)
        .agg(F.max(version).alias("_held"))
    )
    newer_records = lookup_join(records, max_versions, [key]).where(
        existing_version.isNull() | (version > existing_version)
    )
    action = when(existing_version.isNull(), "inserted").otherwise("updated")
    table.upsert(
        newer_records.select(*map(named, records.columns), action.alias("action")),
        [key],
        label,
    )


def upsert_patient_updates(
    updates: DataFrame,
    patient_gender: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
) -> None:
    """Merge patient updates into the patients table, and quarantine those without an id."""
    warehouse.quarantine("patient_updates").append(
        updates.where(isnull("patient_id")).distinct(), label
    )
    records = standardize.standard_patients(
        get_latest_updates(updates, "patient_id"), patient_gender
    )
    upsert_records(warehouse.table("patients"), records, "patient_id", label)


def upsert_encounter_updates(
    updates: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Merge encounter updates into the encounters table, and quarantine those without an id."""
    warehouse.quarantine("encounter_updates").append(
        updates.where(isnull("id")).distinct(), label
    )
    records = standardize.standard_encounters(get_latest_updates(updates, "id"))
    upsert_records(warehouse.table("encounters"), records, "encounter_id", label)


def append_new_medications(
    files: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Append and return the delivered CSV rows that are not already in the medications table."""
    valid_rows = ingest_medications(files, warehouse, label).where(~col("malformed"))
    incoming = standardize.standard_medications(
        valid_rows.drop("file_id", "line_no", "malformed")
    )
    table = warehouse.table("medications")
    return table.append(
        (
            find_new_rows(incoming, table.read())
            if table.exists()
            else incoming.distinct()
        ),
        label,
    )


def append_symptoms(
    symptoms: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Pivot and append an extract of symptom reports. New pathologies add columns to the table schema."""
    warehouse.append("symptoms", build_profile_by_pathology(symptoms), label)


def summarize_symptom_column_usage(warehouse: Warehouse) -> DataFrame:
    """Return the originating load, row count, non-null count and sum of each pivoted symptom column."""
    table = warehouse.table("symptoms")
    column_stats = [
        {
            "column_name": name,
            "first_load": load,
            "row_count": count("*"),
            "filled_count": count(named(name)),
            "value_sum": F.sum(named(name)),
        }
        for name, load in table.column_origins().items()
        if name not in PROFILE_KEYS
    ]
    if not column_stats:
        schema = "column_name string, first_load int, row_count bigint, filled_count bigint, value_sum bigint"
        return create_literal_df(warehouse.spark, [], schema)
    return table.read().select(inline_records(column_stats))


def refresh_wide_table(
    table: Table,
    affected_ids: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    reports: DataFrame,
    label: str | None = None,
) -> None:
    """Rebuild and upsert wide table rows for only the distinct patient ids in ``affected_ids``.

    The four inputs are the full, current standardized tables, with symptom reports not yet exploded.
    """
    patients = selective_lookup_join(patients, affected_ids, ["patient_id"])
    # The join to patients drops the prefilter's false positives, so these inputs need no extra shuffle.
    conditions, medications, reports = (
        prefilter_by_keys(df, affected_ids, ["patient_id"])
        for df in (conditions, medications, reports)
    )
    table.upsert(
        build_wide_table(
            patients, conditions, medications, build_symptom_profile(reports)
        ),
        ["patient_id"],
        label,
    )


def patients_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Store the first extract of patients, merge the later updates in, and return the table."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.append(
        "patients", standardize.standardize_patients(spark, data_dir), "first extract"
    )
    upsert_patient_updates(
        *read_tables(spark, data_dir, "patient_updates", "patient_gender"),
        warehouse,
        label,
    )
    return warehouse.read("patients").drop("extracted_at").fillna({"action": "kept"})


def encounters_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Store the first extract of encounters, merge new and corrected ones in, and return the table."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.append(
        "encounters",
        standardize.standardize_encounters(spark, data_dir),
        "first extract",
    )
    upsert_encounter_updates(
        read_table(spark, data_dir, "encounter_updates"), warehouse, label
    )
    return warehouse.read("encounters").drop("extracted_at", "action")


def medications_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Store the first extract of medications, then append and return what the delivered files add."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.append(
        "medications",
        standardize.standardize_medications(spark, data_dir),
        "first extract",
    )
    return append_new_medications(
        read_table(spark, data_dir, "medication_files"), warehouse, label
    )


def wide_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Write the wide table, refresh it with patient updates and new workbooks, and report the changes."""
    warehouse = Warehouse(spark, output_dir)
    sources = read_sources(spark, data_dir)
    updates, workbooks = read_tables(
        spark, data_dir, "patient_updates", "condition_workbooks"
    )
    patients = standardize.standard_patients(sources.patients, sources.patient_gender)
    patients = warehouse.append("patients", patients, "first extract")
    conditions = standardize.standard_conditions(sources.conditions)
    medications = standardize.standard_medications(sources.medications)
    reports = standardize.standardize_symptom_reports(sources.symptoms)
    table = warehouse.table(WIDE_TABLE)

    steps = [
        lambda: table.append(
            build_wide_table(
                patients, conditions, medications, build_symptom_profile(reports)
            ),
            "first extract",
        ),
        lambda: standardize.standard_conditions(
            ingest_conditions(workbooks, warehouse, label)
        ),
        lambda: upsert_patient_updates(
            updates, sources.patient_gender, warehouse, label
        ),
    ]
    before, new_conditions, _ = run_concurrently(spark, lambda step: step(), steps)
    changed_ids = union_by_name(
        [updates.select(patient_key("patient_id")), new_conditions.select("patient_id")]
    )
    affected_ids = materialize(changed_ids.dropna().distinct())
    all_conditions = union_by_name([conditions, new_conditions])
    refresh_wide_table(
        table,
        affected_ids,
        warehouse.read("patients"),
        all_conditions,
        medications,
        reports,
        label,
    )
    return _build_refresh_report(before, table.read(), affected_ids)


def _build_refresh_report(
    before: DataFrame, after: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    counts_before = before.groupBy("patient_id").agg(count("*").alias("rows_before"))
    summary_after = (
        after.groupBy("patient_id", "conditions_source_code", "address")
        .count()
        .groupBy("patient_id")
        .agg(
            F.sum("count").alias("rows_after"),
            count_distinct("conditions_source_code").alias("condition_codes"),
            F.min("address").alias("address"),
        )
    )
    return (
        join_on(summary_after, counts_before, ["patient_id"], "left", nulls_equal=True)
        .join(affected_ids.withColumn("refreshed", lit(True)), "patient_id", "left")
        .fillna({"refreshed": False, "rows_before": 0})
        .select(
            "patient_id",
            "refreshed",
            "rows_before",
            "rows_after",
            "condition_codes",
            "address",
        )
    )
