"""DuckDB reference queries for testing the results of the daily job and the trial database load."""

from caremill.plans import standardize_sql
from caremill.plans.standardize import RAW_PATIENT_RENAMES
from caremill.plans.symptoms_sql import SYMPTOM_PROFILE
from caremill.plans.wide_sql import WIDE_TABLE
from caremill.quality.stored_suites_sql import SUITE_RESULTS, column_stats_sql
from caremill.sources.schemas import PATIENTS

# The symptoms table has the same rows as the profile, with more columns.
STANDARD_TABLES = {
    "patients": standardize_sql.STANDARDIZE_PATIENTS,
    "conditions": standardize_sql.STANDARDIZE_CONDITIONS,
    "medications": standardize_sql.STANDARDIZE_MEDICATIONS,
    "encounters": standardize_sql.STANDARDIZE_ENCOUNTERS,
    "symptoms": SYMPTOM_PROFILE,
}

LOAD_PRESENTATION_DATABASE = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, count(*) AS rows_after_first, 2 * count(*) AS rows_after_second,
           count(DISTINCT t) AS distinct_rows, count(DISTINCT patient_id) AS patient_count
    FROM ({query}) t
    """ for name, query in STANDARD_TABLES.items())

_PATIENT_STATS = "UNION ALL".join(
    column_stats_sql("patients", name, "standard", RAW_PATIENT_RENAMES.get(name, name))
    for name in PATIENTS.names
)

DAILY_ETL_NAMED_SUITES = f"""
WITH standard AS ({standardize_sql.STANDARDIZE_PATIENTS})
SELECT 'check' AS kind, suite_name AS name, check_no, element_count AS row_count, unexpected_count, status
FROM ({SUITE_RESULTS.format(figures=_PATIENT_STATS)}) JOIN expectation_suites USING (suite_name)
WHERE source_table = 'patients'
""" + "".join(
    f"UNION ALL SELECT 'table', '{name}', NULL, count(*), NULL, NULL FROM ({query})"
    for name, query in {**STANDARD_TABLES, "wide_table": WIDE_TABLE}.items()
)
