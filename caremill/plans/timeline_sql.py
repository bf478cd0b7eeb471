"""DuckDB reference query used to test the patient timeline."""

from caremill.functions.parsing_sql import time_sql

PATIENT_TIMELINE = f"""
WITH listed (source, patient, encounter, code, start, stop) AS (
    SELECT 'conditions', patient, encounter, code::VARCHAR, start, stop FROM conditions
    UNION ALL SELECT 'medications', patient, encounter, code, {time_sql("start")}, {time_sql("stop")} FROM medications
    UNION ALL SELECT 'encounters', patient, id, code::VARCHAR, start, stop FROM encounters
),
events AS (
    SELECT lower(patient) AS patient_id, start AS start_time, source, code, lower(encounter) AS encounter_id,
           max(stop) AS stop_time
    FROM listed WHERE patient IS NOT NULL AND start IS NOT NULL GROUP BY ALL
)
SELECT patient_id, row_number() OVER in_time AS event_no, * EXCLUDE (patient_id),
       (start_time::DATE - lag(start_time::DATE) OVER in_time)::INTEGER AS days_since_previous
FROM events
WINDOW in_time AS (PARTITION BY patient_id ORDER BY start_time, source, code NULLS FIRST, encounter_id NULLS FIRST)
"""
