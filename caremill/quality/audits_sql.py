"""DuckDB reference queries used to test the data quality audits."""

from caremill.functions.parsing_sql import time_sql
from caremill.plans.symptoms_sql import CATEGORIES, explode_symptoms_sql

SHARED_SSN_REPORT = """
SELECT *, count(*) OVER (PARTITION BY social_security_number) AS patient_count
FROM (SELECT DISTINCT ssn AS social_security_number, lower(patient_id) AS patient_id
      FROM patients WHERE ssn IS NOT NULL AND patient_id IS NOT NULL)
QUALIFY patient_count > 1
"""

DEMOGRAPHIC_CONFLICTS = """
WITH stated(patient_id, attribute, value, reported) AS (
    SELECT lower(id), 'gender', gender, false FROM patient_gender
    UNION SELECT lower(patient_id), 'race', race, false FROM patients
    UNION SELECT lower(patient_id), 'ethnicity', ethnicity, false FROM patients
    UNION SELECT lower(patient), 'gender', gender, true FROM symptoms
    UNION SELECT lower(patient), 'race', race, true FROM symptoms
    UNION SELECT lower(patient), 'ethnicity', ethnicity, true FROM symptoms
)
SELECT patient_id, attribute,
       coalesce(list(value ORDER BY value) FILTER (NOT reported), []) AS registry_values,
       coalesce(list(value ORDER BY value) FILTER (reported), []) AS reported_values
FROM stated WHERE patient_id IS NOT NULL AND value IS NOT NULL
GROUP BY patient_id, attribute HAVING count(DISTINCT value) > 1
"""

EVENT_DATE_VIOLATIONS = f"""
WITH dated(source, patient_id, encounter_id, start_time, stop_time) AS (
    SELECT 'conditions', lower(patient), lower(encounter), start, stop FROM conditions
    UNION ALL SELECT 'encounters', lower(patient), lower(id), start, stop FROM encounters
    UNION ALL SELECT 'medications', lower(patient), lower(encounter), {time_sql("start")}, {time_sql("stop")}
              FROM medications
),
lives AS (
    SELECT lower(patient_id) AS patient_id, min({time_sql("birthdate")})::DATE AS birth,
           max({time_sql("deathdate")})::DATE AS death
    FROM patients GROUP BY 1
)
SELECT source, rule, patient_id, encounter_id, start_time, stop_time
FROM (SELECT *, unnest(['no_start', 'stop_before_start', 'before_birth', 'after_death']) AS rule,
             unnest([start_time IS NULL, stop_time < start_time,
                     start_time::DATE < birth, start_time::DATE > death]) AS broken
      FROM dated LEFT JOIN lives USING (patient_id))
WHERE broken
"""

SYMPTOM_STRING_AUDIT = f"""
WITH reports AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM symptoms),
per_report AS (
    SELECT r.row_no, r.pathology, r.num_symptoms, count(piece) AS pieces, count(symptom_value) AS pairs,
           count(symptom_value) FILTER (symptom_name NOT IN {CATEGORIES}) AS others,
           count(DISTINCT symptom_name) FILTER (symptom_value IS NOT NULL) AS names
    FROM reports r LEFT JOIN {explode_symptoms_sql("reports")} p ON p.row_no = r.row_no GROUP BY ALL
)
SELECT pathology, count(*) AS row_count, count(*) FILTER (pieces = 0) AS null_rows,
       sum(pieces)::BIGINT AS piece_count, sum(pieces - pairs)::BIGINT AS ignored_pieces,
       sum(others)::BIGINT AS other_name_pairs, count(*) FILTER (names < pairs) AS repeated_name_rows,
       count(*) FILTER (num_symptoms IS DISTINCT FROM pairs::VARCHAR) AS count_mismatch_rows
FROM per_report GROUP BY pathology
"""

ENCOUNTER_COST_OUTLIERS = """
WITH claims AS (
    SELECT DISTINCT lower(id) AS encounter_id, lower(encounterclass) AS encounter_type,
           total_claim_cost AS allowed_amount
    FROM encounters WHERE id IS NOT NULL AND isfinite(total_claim_cost)
),
quartiles AS (
    SELECT encounter_type, sorted[ceil(len(sorted) / 4)::BIGINT] AS q1,
           sorted[ceil(3 * len(sorted) / 4)::BIGINT] AS q3
    FROM (SELECT encounter_type, list(allowed_amount ORDER BY allowed_amount) AS sorted FROM claims GROUP BY 1)
)
SELECT c.*, q3 + 3 * (q3 - q1) AS upper_limit, if(allowed_amount < 0, 'negative', 'high') AS reason
FROM claims c JOIN quartiles q ON c.encounter_type IS NOT DISTINCT FROM q.encounter_type
WHERE allowed_amount < 0 OR allowed_amount > upper_limit
"""
