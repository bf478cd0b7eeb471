"""DuckDB reference queries for testing the medication reason audit and treatment pathways."""

from caremill.analytics.cohorts_sql import CASES, DISPENSINGS, TREATMENT_JOIN_CONDITION

_MATCHING_DIAGNOSES = "FROM conditions c WHERE lower(c.patient) = m.id AND c.code::VARCHAR = m.reason AND c.start IS NOT NULL"

MEDICATION_REASON_AUDIT = f"""
WITH stated AS (
    SELECT id, if(reasoncode LIKE '%.0', reasoncode[:-3], reasoncode) AS reason, start::DATE AS day FROM ({DISPENSINGS})
    WHERE id IS NOT NULL AND reasoncode IS NOT NULL AND start IS NOT NULL
),
judged AS (
    SELECT reason, EXISTS ({_MATCHING_DIAGNOSES}) AS ever, EXISTS ({_MATCHING_DIAGNOSES} AND c.start::DATE <= day) AS earlier,
           EXISTS ({_MATCHING_DIAGNOSES} AND day BETWEEN c.start::DATE AND coalesce(c.stop::DATE, day)) AS active
    FROM stated m
)
SELECT reason, count(*) AS row_count, count(*) FILTER (active) AS active_rows,
       count(*) FILTER (earlier AND NOT active) AS resolved_rows,
       count(*) FILTER (ever AND NOT earlier) AS diagnosed_later_rows,
       count(*) FILTER (NOT ever) AS never_diagnosed_rows
FROM judged GROUP BY reason
"""

TREATMENT_PATHWAYS = f"""
WITH firsts AS (
    SELECT c.patient_id, c.code, m.code AS drug, min(m.start) AS first_start
    FROM ({CASES}) c JOIN ({DISPENSINGS}) m ON {TREATMENT_JOIN_CONDITION} WHERE m.code IS NOT NULL GROUP BY ALL
)
SELECT code, pathway, count(*) AS case_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY code) AS percentage
FROM (SELECT code, list(drug ORDER BY first_start, drug) AS pathway FROM firsts GROUP BY patient_id, code)
GROUP BY code, pathway
"""
