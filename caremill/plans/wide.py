"""The wide table: each patient joined to every combination of their conditions, medications and symptoms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from caremill.functions.names import patient_key
from caremill.functions.numbers import percent
from caremill.operators.frames import rename_columns, union_with_source
from caremill.operators.joins import fan_out_join
from caremill.plans import standardize
from caremill.plans.symptoms import PROFILE_KEYS, build_symptom_profile
from caremill.session import run_concurrently
from caremill.sinks.warehouse import Warehouse
from caremill.sources import schemas
from caremill.sources.tables import Sources, read_sources
from caremill.storage import materialize

WIDE_TABLE = "wide_table"

PATIENT_COLUMNS = [
    standardize.RAW_PATIENT_RENAMES.get(name, name) for name in schemas.PATIENTS.names
]
CONDITION_COLUMNS = [
    standardize.CONDITION_RENAMES.get(name, name) for name in schemas.CONDITIONS.names
]
MEDICATION_COLUMNS = [
    standardize.MEDICATION_RENAMES.get(name, name) for name in schemas.MEDICATIONS.names
]


def build_wide_table(
    patients: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    symptoms: DataFrame,
) -> DataFrame:
    """Left join standardized patients to their standardized conditions, medications and symptom profile.

    The joins fan out per patient; a table with no match contributes a single row of nulls. Conflicting
    column names are prefixed with their source so that the result can be written.
    """
    conditions = rename_columns(
        conditions.select(*CONDITION_COLUMNS),
        {"encounter_id": "condition_encounter_id"},
    )
    medications = rename_columns(
        medications.select(*MEDICATION_COLUMNS),
        {"encounter_id": "medication_encounter_id"},
    )
    symptoms = rename_columns(
        symptoms, {"race": "symptom_race", "ethnicity": "symptom_ethnicity"}
    )
    joined = fan_out_join(
        patients.select(*PATIENT_COLUMNS),
        [symptoms, conditions, medications],
        ["patient_id"],
    )
    return joined.select(
        *dict.fromkeys(
            PATIENT_COLUMNS
            + conditions.columns
            + medications.columns
            + symptoms.columns
        )
    )


def build_wide_table_from_sources(sources: Sources) -> DataFrame:
    """Build the wide table from the raw sources.

    The join reads its inputs twice, first to size them, so the two that require a shuffle are materialized.
    """
    join_inputs = [
        standardize.standard_patients(sources.patients, sources.patient_gender),
        build_symptom_profile(sources.symptoms),
    ]
    patients, symptoms = run_concurrently(
        sources.patients.sparkSession, materialize, join_inputs
    )
    conditions = standardize.standard_conditions(sources.conditions)
    return build_wide_table(
        patients,
        conditions,
        standardize.standard_medications(sources.medications),
        symptoms,
    )


def compute_fanout(sources: Sources) -> DataFrame:
    """Compute the wide table's row count per patient id without running the joins."""
    reports = standardize.standardize_symptom_reports(sources.symptoms).dropna(
        subset="symptoms"
    )
    ids_by_source = {
        "registrations": sources.patients.select(patient_key("patient_id")),
        "gender_rows": sources.patient_gender.select(patient_key("id")).dropna(),
        "condition_rows": sources.conditions.select(patient_key()).dropna(),
        "medication_rows": sources.medications.select(patient_key()).dropna(),
        "symptom_groups": reports.select(*PROFILE_KEYS)
        .distinct()
        .select("patient_id")
        .dropna(),
    }

    def fanout(count_column: str) -> Column:
        return greatest(count_column, lit(1))

    count_columns = ["condition_rows", "medication_rows", "symptom_groups"]
    patient_rows = col("registrations") * fanout("gender_rows")
    wide_rows = (
        patient_rows
        * fanout("condition_rows")
        * fanout("medication_rows")
        * fanout("symptom_groups")
    )
    counts = (
        union_with_source(ids_by_source, "side")
        .groupBy("patient_id")
        .agg(*[count_if(col("side") == side).alias(side) for side in ids_by_source])
        .where(col("registrations") > 0)
        .select(
            "patient_id",
            patient_rows.alias("patient_rows"),
            *count_columns,
            wide_rows.alias("wide_rows"),
        )
    )
    return counts.withColumn(
        "percentage", percent("wide_rows", counts.agg(F.sum("wide_rows")).scalar())
    )


def wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Build the wide table, append it to the warehouse and return the stored rows."""
    return Warehouse(spark, output_dir).append(
        WIDE_TABLE, build_wide_table_from_sources(read_sources(spark, data_dir)), label
    )


def wide_table_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's expected row count and share of the wide table."""
    return compute_fanout(read_sources(spark, data_dir))
