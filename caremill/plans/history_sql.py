"""DuckDB reference queries for testing patient change tracking."""

from caremill.plans.incremental_sql import latest_updates_sql

PATIENT_HISTORY = """
WITH states AS (
    SELECT lower(patient_id) AS id, address, zip, marital, NULL::TIMESTAMP AS valid_from FROM patients
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY address, zip, marital) = 1
    UNION ALL
    SELECT lower(patient_id) AS id, address, zip, marital, extracted_at FROM patient_updates
    QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states WHERE id IS NOT NULL
    QUALIFY [address, zip, marital] IS DISTINCT FROM
            lag([address, zip, marital]) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id AS patient_id, (row_number() OVER w)::INTEGER AS version_no, address, zip AS zip_code,
       marital AS marital_status, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""

PATIENT_FIELD_CHANGES = f"""
WITH earlier AS (
    FROM patients UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE patient_id)))
),
newest AS (
    FROM {latest_updates_sql("patient_updates", "patient_id")}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (patient_id, update_id, extracted_at))))
)
SELECT lower(n.patient_id) AS patient_id, n.column_name, min(e.value) AS old_value,
       n.value AS new_value, update_id
FROM newest n JOIN earlier e ON lower(n.patient_id) = lower(e.patient_id) AND n.column_name = e.column_name
GROUP BY ALL HAVING bool_and(e.value IS DISTINCT FROM n.value)
"""
