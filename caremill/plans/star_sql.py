"""DuckDB reference query for testing the star schema: facts joined to dimensions, without surrogate keys."""

from caremill.plans.history_sql import PATIENT_HISTORY
from caremill.plans.incremental_sql import ENCOUNTERS_UPSERT

FACTS_WITH_DIMENSIONS = f"""
SELECT encounter_id, encounter_start_date, allowed_amount, h.patient_id, version_no, zip_code, facility_id,
       attending_provider_id AS provider_id, attending_provider_name AS payer_id
FROM ({ENCOUNTERS_UPSERT}) e LEFT JOIN ({PATIENT_HISTORY}) h
    ON h.patient_id = e.patient_id
    AND coalesce(valid_from, '-infinity') <= encounter_start_date
    AND encounter_start_date < coalesce(valid_to, 'infinity')
"""
