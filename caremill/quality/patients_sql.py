"""DuckDB reference queries for the patient suite results, used by the tests."""

from caremill.plans.standardize_sql import STANDARDIZE_PATIENTS


def _row_checks_sql(
    source_query: str, id_column: str, ssn: str, passport: str, batch_key: str = "NULL"
) -> str:
    """Build a subquery with one row per ``source_query`` row and check, including a ``fails`` flag."""
    return f"""(
    SELECT *, CASE WHEN check_no <= 2 THEN value IS NULL
                   ELSE count(value) OVER (PARTITION BY {batch_key}, check_no, value) > 1 END AS fails
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS check_no,
                 unnest([{id_column}, {ssn}, {id_column}, {ssn}, {passport}]) AS value
          FROM (SELECT *, row_number() OVER () AS row_no FROM ({source_query})))
    )"""


_PATIENT_ROW_CHECKS = _row_checks_sql(
    STANDARDIZE_PATIENTS, "patient_id", "social_security_number", "passport_number"
)
_UPDATE_ROW_CHECKS = _row_checks_sql(
    "SELECT DISTINCT * FROM patient_updates",
    "lower(patient_id)",
    "ssn",
    "passport",
    "extracted_at::DATE",
)

# Check results for a single run, excluding run_name.
PATIENT_CHECK_RESULTS = f"""
SELECT check_no, expectation, column_name, count(row_no) AS element_count,
       count(row_no) - count(value) AS missing_count, count(*) FILTER (fails) AS unexpected_count,
       100 * unexpected_count / nullif(if(check_no <= 2, count(row_no), count(value)), 0) AS unexpected_percent,
       unexpected_count = 0 AS success
FROM (VALUES (1, 'not_null', 'PATIENT_ID'), (2, 'not_null', 'SSN'), (3, 'unique', 'PATIENT_ID'),
             (4, 'unique', 'SSN'), (5, 'unique', 'PASSPORT')) checks(check_no, expectation, column_name)
LEFT JOIN {_PATIENT_ROW_CHECKS} USING (check_no)
GROUP BY check_no, expectation, column_name
"""

PATIENTS_UNEXPECTED_ROWS = f"""
SELECT check_no, value AS unexpected_value, patient_id, first_name, last_name FROM {_PATIENT_ROW_CHECKS} WHERE fails
"""

PATIENTS_QUALITY_REPORT = f"""
SELECT check_no,
       (row_number() OVER (PARTITION BY check_no ORDER BY count(*) DESC, unexpected_value))::INTEGER AS place,
       unexpected_value, count(*) AS row_count
FROM ({PATIENTS_UNEXPECTED_ROWS}) GROUP BY check_no, unexpected_value QUALIFY place <= 20
"""

PATIENTS_GATED_LOAD = f"""
SELECT patient_id, social_security_number, passport_number,
       coalesce(string_agg(check_no, ',' ORDER BY check_no) FILTER (fails), '') AS failed_checks,
       if(bool_or(fails), 'quarantined', 'loaded') AS destination
FROM {_PATIENT_ROW_CHECKS} GROUP BY row_no, patient_id, social_security_number, passport_number
"""

VALIDATION_HISTORY = f"""
SELECT *, unexpected_count = 0 AS success,
       lag(unexpected_count) OVER (PARTITION BY check_no ORDER BY run_name) AS previous_unexpected_count
FROM (SELECT strftime(extracted_at, '%Y%m%d-000000-patients_suite') AS run_name, check_no,
             count(*) AS element_count, count(*) FILTER (fails) AS unexpected_count
      FROM {_UPDATE_ROW_CHECKS} GROUP BY ALL)
"""
