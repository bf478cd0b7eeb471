"""DuckDB reference queries for testing the standardized tables."""

from caremill.functions.parsing_sql import int_sql


def standardize_patients_sql(source: str, extra_columns: str = "") -> str:
    """Return a query that standardizes the raw patients in ``source`` and appends ``extra_columns``."""
    return f"""
    SELECT lower(p.patient_id) AS patient_id, birthdate AS birth_date, deathdate AS death_date,
           ssn AS social_security_number, drivers AS drivers_name_plate, passport AS passport_number,
           prefix, translate("first", '0123456789', '') AS first_name,
           translate("last", '0123456789', '') AS last_name, suffix,
           translate(maiden, '0123456789', '') AS maiden_name, marital AS marital_status, race,
           ethnicity, g.gender AS sex, birthplace, address, city, state, county,
           {int_sql("fips")} AS fips, zip AS zip_code, lat AS latitude, lon AS longitude,
           healthcare_expenses, healthcare_coverage, income, {extra_columns}
    FROM {source} p LEFT JOIN patient_gender g ON lower(p.patient_id) = lower(g.id)
    """


def standardize_medications_sql(source: str) -> str:
    """Return a query that standardizes the raw medications in ``source``."""
    return f"""
    SELECT start AS dispensing_date, stop AS medication_stop_date, lower(patient) AS patient_id,
           payer AS provider_id, lower(encounter) AS encounter_id, code AS medication_source_code,
           description AS medication_source_description, base_cost, payer_coverage,
           dispenses AS quantity, totalcost AS total_cost,
           {int_sql("reasoncode")} AS medication_reason_code,
           reasondescription AS medication_reason_description
    FROM {source}
    """


def standardize_encounters_sql(source: str, extra_columns: str = "") -> str:
    """Return a query that standardizes the raw encounters in ``source`` and appends ``extra_columns``."""
    return f"""
    SELECT lower(id) AS encounter_id, start AS encounter_start_date, stop AS encounter_end_date,
           lower(patient) AS patient_id, organization AS facility_id,
           provider AS attending_provider_id, payer AS attending_provider_name,
           encounterclass AS encounter_type, code AS admit_source_code,
           description AS admit_source_description, base_encounter_cost AS charge_amount,
           total_claim_cost AS allowed_amount, payer_coverage AS paid_amount,
           try_cast(trunc(reasoncode) AS INTEGER) AS primary_diagnosis_code,
           reasondescription AS primary_diagnosis_description, {extra_columns}
    FROM {source}
    """


STANDARDIZE_PATIENTS = standardize_patients_sql("patients")
STANDARDIZE_MEDICATIONS = standardize_medications_sql("medications")
STANDARDIZE_ENCOUNTERS = standardize_encounters_sql("encounters")

STANDARDIZE_CONDITIONS = """
SELECT start AS onset_date, stop AS resolved_date, lower(patient) AS patient_id,
       lower(encounter) AS encounter_id, code AS conditions_source_code,
       description AS conditions_normalized_description
FROM conditions
"""
