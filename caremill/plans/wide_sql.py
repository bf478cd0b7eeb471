"""DuckDB reference queries used to test the wide table and its join fan-out."""

from caremill.plans.standardize_sql import (
    STANDARDIZE_CONDITIONS,
    STANDARDIZE_MEDICATIONS,
    STANDARDIZE_PATIENTS,
)
from caremill.plans.symptoms_sql import SYMPTOM_PROFILE

WIDE_TABLE = f"""
SELECT p.*,
       c.* EXCLUDE (patient_id) RENAME (encounter_id AS condition_encounter_id),
       m.* EXCLUDE (patient_id) RENAME (encounter_id AS medication_encounter_id),
       s.* EXCLUDE (patient_id) RENAME (race AS symptom_race, ethnicity AS symptom_ethnicity)
FROM ({STANDARDIZE_PATIENTS}) p
LEFT JOIN ({STANDARDIZE_CONDITIONS}) c ON c.patient_id = p.patient_id
LEFT JOIN ({STANDARDIZE_MEDICATIONS}) m ON m.patient_id = p.patient_id
LEFT JOIN ({SYMPTOM_PROFILE}) s ON s.patient_id = p.patient_id
"""

WIDE_TABLE_FANOUT = f"""
WITH profile AS ({SYMPTOM_PROFILE}),
counts AS (
    SELECT patient_id, patient_rows,
           (SELECT count(*) FROM conditions WHERE lower(patient) = p.patient_id) AS condition_rows,
           (SELECT count(*) FROM medications WHERE lower(patient) = p.patient_id) AS medication_rows,
           (SELECT count(*) FROM profile s WHERE s.patient_id = p.patient_id) AS symptom_groups
    FROM (SELECT patient_id, count(*) AS patient_rows FROM ({STANDARDIZE_PATIENTS}) GROUP BY 1) p
)
SELECT *, 100 * wide_rows / sum(wide_rows) OVER () AS percentage
FROM (SELECT *, patient_rows * greatest(condition_rows, 1) * greatest(medication_rows, 1)
                * greatest(symptom_groups, 1) AS wide_rows
      FROM counts)
"""
