"""DuckDB reference queries for testing the deduplication key comparison and retired id reports."""

from caremill.analytics.duplicates import CANDIDATE_KEYS
from caremill.functions.parsing_sql import time_sql
from caremill.plans.standardize_sql import STANDARDIZE_PATIENTS

DUPLICATE_KEY_COMPARISON = "UNION ALL".join(f"""
    SELECT '{key}' AS person_key, count(*) AS distinct_patients, (sum(n) - count(*))::BIGINT AS duplicate_rows,
           count(*) FILTER (n > 1) AS duplicate_groups, count(*) FILTER (births > 1) AS mixed_birth_groups,
           max(n) AS largest_group
    FROM (SELECT count(*) AS n, count(DISTINCT {time_sql("birth_date")}) FILTER (length(birth_date) = 10) AS births
          FROM ({STANDARDIZE_PATIENTS}) GROUP BY {key})
    HAVING count(*) > 0
    """ for key in map(", ".join, CANDIDATE_KEYS))

RETIRED_PATIENT_IDS = f"""
WITH members AS (
    SELECT patient_id, min(patient_id) OVER (PARTITION BY first_name, last_name, marital_status, sex) AS survivor
    FROM ({STANDARDIZE_PATIENTS}) WHERE patient_id IS NOT NULL
)
SELECT *, (SELECT count(*) FROM conditions WHERE lower(patient) = patient_id) AS condition_rows,
       (SELECT count(*) FROM medications WHERE lower(patient) = patient_id) AS medication_rows,
       (SELECT count(*) FROM encounters WHERE lower(patient) = patient_id) AS encounter_rows,
       (SELECT count(*) FROM symptoms WHERE lower(patient) = patient_id) AS symptom_rows
FROM (SELECT patient_id, min(survivor) AS surviving_id FROM members
      WHERE patient_id NOT IN (SELECT survivor FROM members) GROUP BY 1)
"""
