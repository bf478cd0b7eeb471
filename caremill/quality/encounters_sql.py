"""DuckDB reference queries used to test the encounter audits. Stays are exploded into one row per night."""

from caremill.plans.incremental_sql import latest_updates_sql

REBILLED_ENCOUNTERS = """
SELECT lower(id) AS encounter_id, count(DISTINCT total_claim_cost) AS claim_count,
       min(total_claim_cost) AS least_amount, max(total_claim_cost) AS greatest_amount,
       sum(DISTINCT total_claim_cost) - greatest_amount AS surplus
FROM encounters WHERE id IS NOT NULL AND isfinite(total_claim_cost) GROUP BY 1 HAVING claim_count > 1
"""

DOUBLE_BOOKED_STAYS = """
WITH nights AS (
    SELECT lower(patient) AS patient_id, organization, start, stop,
           unnest(generate_series(date_trunc('day', start), stop, INTERVAL 1 DAY)) AS midnight
    FROM encounters WHERE lower(encounterclass) = 'inpatient' AND patient IS NOT NULL AND stop > start
),
clashes AS (
    SELECT patient_id, midnight::DATE AS day FROM nights WHERE midnight >= start AND midnight < stop
    GROUP BY ALL HAVING count(DISTINCT organization) > 1
)
SELECT patient_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS night_count
FROM (SELECT *, day - (row_number() OVER (PARTITION BY patient_id ORDER BY day))::INTEGER AS run FROM clashes)
GROUP BY patient_id, run
"""

MISATTRIBUTED_EVENTS = """
WITH visits AS (SELECT lower(id) AS id, lower(patient) AS patient FROM encounters),
cited(encounter_id, patient_id, is_condition) AS (
    SELECT lower(encounter), lower(patient), true FROM conditions
    UNION ALL SELECT lower(encounter), lower(patient), false FROM medications
)
SELECT * FROM (
    SELECT encounter_id, patient_id, count(*) FILTER (is_condition) AS condition_rows,
           count(*) FILTER (NOT is_condition) AS medication_rows,
           (SELECT min(patient) FROM visits WHERE id = encounter_id) AS encounter_patient_id
    FROM cited
    WHERE patient_id IS NOT NULL AND NOT EXISTS (FROM visits WHERE id = encounter_id AND patient = patient_id)
    GROUP BY encounter_id, patient_id
)
WHERE encounter_patient_id IS NOT NULL
"""

ENCOUNTER_RESTATEMENTS = f"""
WITH moves AS (
    SELECT *, false AS is_new FROM encounters WHERE lower(id) IN (SELECT lower(id) FROM encounter_updates)
    UNION ALL BY NAME SELECT *, true AS is_new FROM {latest_updates_sql("encounter_updates", "id")}
)
SELECT organization AS facility_id, date_trunc('month', start)::DATE AS month,
       count(*) FILTER (NOT is_new) AS rows_withdrawn, count(*) FILTER (is_new) AS rows_entered,
       coalesce(sum(amount) FILTER (NOT is_new), 0) AS amount_withdrawn,
       coalesce(sum(amount) FILTER (is_new), 0) AS amount_entered, amount_entered - amount_withdrawn AS net_change
FROM (SELECT *, try_cast(total_claim_cost::VARCHAR AS DECIMAL(18, 2)) AS amount FROM moves)
GROUP BY 1, 2
"""
