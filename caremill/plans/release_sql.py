"""DuckDB reference query for testing the pseudonymized release."""

from caremill.functions.parsing_sql import time_sql
from caremill.plans.release import DEMO_SECRET

PSEUDONYMIZED_RELEASE = f"""
WITH people AS (
    SELECT lower(patient_id) AS person, year(min({time_sql("birthdate")}))::INTEGER AS birth_year,
           min(state) AS state, min(g.gender) AS sex
    FROM patients LEFT JOIN patient_gender g ON lower(patient_id) = lower(g.id)
    WHERE patient_id IS NOT NULL GROUP BY 1
),
shown AS (FROM people QUALIFY count(*) OVER (PARTITION BY birth_year, state, sex) >= 5),
listed AS (
    SELECT 'conditions' AS source, patient, encounter, start, code::VARCHAR AS code FROM conditions
    UNION ALL SELECT 'medications', patient, encounter, {time_sql("start")}, code FROM medications
    UNION ALL SELECT 'encounters', patient, id, start, code::VARCHAR FROM encounters
    UNION ALL SELECT 'patients', person, NULL, NULL, NULL FROM people
)
SELECT source, sha256('{DEMO_SECRET}:' || lower(patient)) AS patient_pseudonym, birth_year, state, sex,
       sha256('{DEMO_SECRET}:' || lower(encounter)) AS encounter_pseudonym, year(start)::INTEGER AS start_year, code
FROM listed LEFT JOIN shown ON person = lower(patient)
"""
