"""Standardize raw sources: apply canonical column names, lowercase ids and cast codes to integers.

No rows are dropped and no values are trimmed. Unrecognized source columns pass through
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from caremill.functions.names import patient_key, strip_digits
from caremill.functions.numbers import double_to_int, text_to_int
from caremill.operators.frames import move_column, rename_columns
from caremill.operators.joins import skew_join
from caremill.sources.tables import read_table, read_tables

# Source column -> name in the presentation layer. Columns not listed keep their names.
PATIENT_RENAMES = {
    "birthdate": "birth_date",
    "deathdate": "death_date",
    "ssn": "social_security_number",
    "drivers": "drivers_name_plate",
    "passport": "passport_number",
    "first": "first_name",
    "last": "last_name",
    "maiden": "maiden_name",
    "marital": "marital_status",
    "zip": "zip_code",
    "lat": "latitude",
    "lon": "longitude",
}
# Mapping for the full standardized patient record, where sex replaces the registry's gender column.
RAW_PATIENT_RENAMES = {**PATIENT_RENAMES, "gender": "sex"}
CONDITION_RENAMES = {
    "start": "onset_date",
    "stop": "resolved_date",
    "patient": "patient_id",
    "encounter": "encounter_id",
    "code": "conditions_source_code",
    "description": "conditions_normalized_description",
}
MEDICATION_RENAMES = {
    "start": "dispensing_date",
    "stop": "medication_stop_date",
    "patient": "patient_id",
    "payer": "provider_id",
    "encounter": "encounter_id",
    "code": "medication_source_code",
    "description": "medication_source_description",
    "dispenses": "quantity",
    "totalcost": "total_cost",
    "reasoncode": "medication_reason_code",
    "reasondescription": "medication_reason_description",
}
ENCOUNTER_RENAMES = {
    "id": "encounter_id",
    "start": "encounter_start_date",
    "stop": "encounter_end_date",
    "patient": "patient_id",
    "organization": "facility_id",
    "provider": "attending_provider_id",
    "payer": "attending_provider_name",
    "encounterclass": "encounter_type",
    "code": "admit_source_code",
    "description": "admit_source_description",
    "base_encounter_cost": "charge_amount",
    "total_claim_cost": "allowed_amount",
    "payer_coverage": "paid_amount",
    "reasoncode": "primary_diagnosis_code",
    "reasondescription": "primary_diagnosis_description",
}
SYMPTOM_RENAMES = {
    "patient": "patient_id",
    "age_begin": "observations_age_start",
    "age_end": "observations_age_end",
    "pathology": "result",
    "num_symptoms": "no_of_symptoms",
}

_SEX_POSITION = 14
_PERSON_NAME_COLUMNS = ("first_name", "last_name", "maiden_name")


def _lowercase_columns(*columns: str) -> dict[str, Column]:
    return {name: lower(name) for name in columns}


def standardize_registrations(patients: DataFrame) -> DataFrame:
    """Standardize patient records and drop the registry's unreliable gender column."""
    return rename_columns(patients.drop("gender"), PATIENT_RENAMES).withColumns(
        {
            **_lowercase_columns("patient_id"),
            **{name: strip_digits(name) for name in _PERSON_NAME_COLUMNS},
            "fips": text_to_int("fips"),
        }
    )


def standard_patients(patients: DataFrame, patient_gender: DataFrame) -> DataFrame:
    """Standardize patient records and join ``sex`` from the gender file, leaving it null if unmatched.

    Ids are matched case-insensitively. A patient with multiple gender rows appears once per match,
    and the uniqueness checks later report these duplicates.
    """
    sex_lookup = patient_gender.select(patient_key("id"), col("gender").alias("sex"))
    joined = skew_join(standardize_registrations(patients), sex_lookup, ["patient_id"])
    return move_column(joined, "sex", _SEX_POSITION)


def standard_conditions(conditions: DataFrame) -> DataFrame:
    """Standardize condition records."""
    return rename_columns(conditions, CONDITION_RENAMES).withColumns(
        _lowercase_columns("patient_id", "encounter_id")
    )


def standard_medications(medications: DataFrame) -> DataFrame:
    """Standardize medication records. Dates and costs remain strings; the reason code is cast to int."""
    return rename_columns(medications, MEDICATION_RENAMES).withColumns(
        {
            **_lowercase_columns("patient_id", "encounter_id"),
            "medication_reason_code": text_to_int("medication_reason_code"),
        }
    )


def standard_encounters(encounters: DataFrame) -> DataFrame:
    """Standardize encounter records, casting the diagnosis code to int."""
    return rename_columns(encounters, ENCOUNTER_RENAMES).withColumns(
        {
            **_lowercase_columns("patient_id", "encounter_id"),
            "primary_diagnosis_code": double_to_int(
                col("primary_diagnosis_code").try_cast("double")
            ),
        }
    )


def standardize_symptom_reports(symptoms: DataFrame) -> DataFrame:
    """Standardize symptom reports, leaving the delimited symptom string unparsed."""
    return rename_columns(symptoms, SYMPTOM_RENAMES).withColumns(
        _lowercase_columns("patient_id")
    )


def standardize_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patients table."""
    return standard_patients(
        *read_tables(spark, data_dir, "patients", "patient_gender")
    )


def standardize_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conditions table."""
    return standard_conditions(read_table(spark, data_dir, "conditions"))


def standardize_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the medications table."""
    return standard_medications(read_table(spark, data_dir, "medications"))


def standardize_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounters table."""
    return standard_encounters(read_table(spark, data_dir, "encounters"))
