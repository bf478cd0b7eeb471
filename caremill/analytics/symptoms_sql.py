"""DuckDB reference queries for testing the symptom reports."""

from caremill.plans.symptoms_sql import (
    CATEGORIES,
    PATIENT_PEAK_SCORES,
    explode_symptoms_sql,
)

PATIENTS_WITH_ALL_SYMPTOMS = f"""
SELECT * FROM ({PATIENT_PEAK_SCORES}) WHERE rash >= 30 AND joint_pain >= 30 AND fatigue >= 30 AND fever >= 30
"""

ALL_SYMPTOMS_THRESHOLD_SHARE = f"""
SELECT count(patient_id) AS patient_count, count(rash) AS qualifying_count,
       100 * qualifying_count / nullif(patient_count, 0) AS percentage
FROM (SELECT DISTINCT lower(patient_id) AS patient_id FROM patients)
LEFT JOIN ({PATIENTS_WITH_ALL_SYMPTOMS}) USING (patient_id)
"""

SYMPTOM_SEVERITY_BY_PATHOLOGY = f"""
SELECT pathology, symptom_name AS symptom, count(*) AS reading_count, avg(symptom_value) AS mean_value,
       list(symptom_value ORDER BY symptom_value)[(count(*) + 1) // 2] AS median_value,
       max(symptom_value) AS max_value, 100 * count(*) FILTER (symptom_value >= 30) / count(*) AS percent_severe
FROM {explode_symptoms_sql("(SELECT DISTINCT * FROM symptoms)")}
WHERE symptom_name IN {CATEGORIES} AND symptom_value IS NOT NULL
GROUP BY pathology, symptom_name
"""
