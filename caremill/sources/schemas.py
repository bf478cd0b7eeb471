"""Explicit schemas for the raw inputs, with columns in source order."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TIME = TimestampNTZType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema from space-separated names. Columns not listed in ``column_types`` default to string."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


PATIENTS = _schema(
    "patient_id birthdate deathdate ssn drivers passport prefix first last suffix maiden marital race "
    "ethnicity gender birthplace address city state county fips zip lat lon healthcare_expenses "
    "healthcare_coverage income"
)
PATIENT_GENDER = _schema("id gender")
SYMPTOMS = _schema(
    "patient gender race ethnicity age_begin age_end pathology num_symptoms symptoms"
)
MEDICATIONS = _schema(
    "start stop patient payer encounter code description base_cost payer_coverage dispenses totalcost "
    "reasoncode reasondescription"
)
CONDITIONS = _schema(
    "start stop patient encounter code description", start=_TIME, stop=_TIME, code=_LONG
)
ENCOUNTERS = _schema(
    "id start stop patient organization provider payer encounterclass code description "
    "base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription",
    start=_TIME,
    stop=_TIME,
    code=_LONG,
    base_encounter_cost=_DOUBLE,
    total_claim_cost=_DOUBLE,
    payer_coverage=_DOUBLE,
    reasoncode=_DOUBLE,
)

# Each update is a full record, prefixed with its update id and the time it was extracted from the registry.
_UPDATE_METADATA = _schema(
    "update_id extracted_at", update_id=_LONG, extracted_at=_TIME
)

SOURCE_SCHEMAS = {
    "patients": PATIENTS,
    "patient_gender": PATIENT_GENDER,
    "symptoms": SYMPTOMS,
    "medications": MEDICATIONS,
    "conditions": CONDITIONS,
    "encounters": ENCOUNTERS,
}

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "patient_updates": StructType(_UPDATE_METADATA.fields + PATIENTS.fields),
    "encounter_updates": StructType(_UPDATE_METADATA.fields + ENCOUNTERS.fields),
    "medication_files": _schema("file_id file_name content", file_id=_LONG),
    "condition_workbooks": _schema(
        "file_id file_name content", file_id=_LONG, content=BinaryType()
    ),
    "expectation_suites": _schema("suite_name source_table suite_json"),
}
