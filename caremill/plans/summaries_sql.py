"""DuckDB reference queries for testing the patient-level and encounter-level summary tables."""

from caremill.plans.symptoms_sql import PATIENT_PEAK_SCORES


def _codes_sql(table: str, predicate: str) -> str:
    codes = "list(DISTINCT code ORDER BY code)"
    return f"coalesce((SELECT {codes} FROM {table} WHERE code IS NOT NULL AND {predicate}), [])"


_PATIENT_PREDICATE = "lower(patient) = k.patient_id"
_ENCOUNTER_PREDICATE = f"{_PATIENT_PREDICATE} AND lower(encounter) = k.encounter_id"

PATIENT_SUMMARY_TABLE = f"""
SELECT k.patient_id,
       {_codes_sql("conditions", _PATIENT_PREDICATE)} AS condition_codes,
       {_codes_sql("medications", _PATIENT_PREDICATE)} AS medication_codes,
       (SELECT count(DISTINCT lower(id)) FROM encounters WHERE {_PATIENT_PREDICATE}) AS encounter_count,
       (SELECT min(start) FROM encounters WHERE {_PATIENT_PREDICATE}) AS first_encounter,
       (SELECT max(start) FROM encounters WHERE {_PATIENT_PREDICATE}) AS last_encounter,
       rash, joint_pain, fatigue, fever
FROM (SELECT DISTINCT lower(patient_id) AS patient_id FROM patients WHERE patient_id IS NOT NULL) k
LEFT JOIN ({PATIENT_PEAK_SCORES}) s ON s.patient_id = k.patient_id
"""

ENCOUNTER_WIDE_TABLE = f"""
SELECT k.*, EXISTS (FROM patients p WHERE lower(p.patient_id) = k.patient_id) AS patient_known,
       {_codes_sql("conditions", _ENCOUNTER_PREDICATE)} AS condition_codes,
       {_codes_sql("medications", _ENCOUNTER_PREDICATE)} AS medication_codes
FROM (SELECT lower(id) AS encounter_id, lower(patient) AS patient_id, min(start) AS encounter_start_date
      FROM encounters WHERE id IS NOT NULL GROUP BY ALL) k
"""
