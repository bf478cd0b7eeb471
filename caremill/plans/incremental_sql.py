"""DuckDB reference queries for testing the incremental loads."""

from caremill.plans.standardize_sql import (
    standardize_encounters_sql,
    standardize_medications_sql,
    standardize_patients_sql,
)
from caremill.sources.deliveries_sql import READ_MEDICATION_FILES


def latest_updates_sql(updates_table: str, id_column: str) -> str:
    """Return a subquery that selects the latest update for each id."""
    return f"""(
    SELECT * FROM {updates_table} WHERE {id_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower({id_column}) ORDER BY extracted_at DESC, update_id DESC) = 1
    )"""


PATIENTS_UPSERT = f"""
WITH stored AS ({standardize_patients_sql("patients")}),
winners AS ({standardize_patients_sql(latest_updates_sql("patient_updates", "patient_id"), "update_id")})
SELECT *, NULL::BIGINT AS update_id, 'kept' AS action FROM stored ANTI JOIN winners USING (patient_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stored USING (patient_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (patient_id)
"""

ENCOUNTERS_UPSERT = f"""
WITH stored AS ({standardize_encounters_sql("encounters")}),
winners AS ({standardize_encounters_sql(latest_updates_sql("encounter_updates", "id"), "update_id")})
SELECT *, NULL::BIGINT AS update_id FROM stored ANTI JOIN winners USING (encounter_id)
UNION ALL SELECT * FROM winners
"""

MEDICATIONS_INCREMENTAL_APPEND = f"""
WITH delivered AS (SELECT * FROM ({READ_MEDICATION_FILES}) WHERE NOT malformed)
{standardize_medications_sql("delivered")} EXCEPT {standardize_medications_sql("medications")}
"""
