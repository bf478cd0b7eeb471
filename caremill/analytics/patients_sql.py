"""DuckDB reference queries for testing the patient reports."""

from caremill.plans.standardize_sql import STANDARDIZE_PATIENTS

_PERSONS = f"""
SELECT first_name, last_name, marital_status, sex, count(*) AS row_count,
       count(DISTINCT patient_id) AS id_count, min(patient_id) AS first_patient_id
FROM ({STANDARDIZE_PATIENTS}) GROUP BY ALL
"""

DISTINCT_PATIENT_COUNT = f"""
SELECT coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(*) AS distinct_patients,
       total_rows - distinct_patients AS duplicate_rows, count(*) FILTER (row_count > 1) AS duplicate_groups
FROM ({_PERSONS})
"""

DUPLICATE_PATIENT_GROUPS = f"SELECT * FROM ({_PERSONS}) WHERE row_count > 1"

RACE_SEX_DISTRIBUTION = f"""
SELECT race, sex, count(*) AS patient_count, 100 * count(*) / (SELECT count(*) FROM ({_PERSONS})) AS percentage,
       coalesce(race, 'None') || ' - ' || coalesce(sex, 'None') AS label
FROM ({STANDARDIZE_PATIENTS}) GROUP BY race, sex
"""
