"""DuckDB reference queries used to test format profiling and drift detection."""

from caremill.sources.deliveries_sql import READ_MEDICATION_FILES
from caremill.sources.schemas import SOURCE_SCHEMAS

_INCREMENTAL_SOURCES = {
    "patients": "patient_updates",
    "encounters": "encounter_updates",
    "medications": "delivered",
}


def _formats_sql(table: str, column: str) -> str:
    letter_mask = rf"""regexp_replace(t."{column}", '[\pL\pM]+', 'A', 'g')"""
    return f"""
    SELECT '{table}' AS source, '{column}' AS column_name,
           regexp_replace(regexp_replace({letter_mask}, '[0-9]+', '9', 'g'), '[A9][A9]+', 'X', 'g') AS value_format,
           count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
    FROM {table} t GROUP BY value_format
    """


def _drift_sql(baseline_table: str, current_table: str, column: str) -> str:
    return f"""
    SELECT '{baseline_table}' AS source, '{column}' AS column_name,
           sum(if(v IS NULL, a, 0) / all_a) * 100 AS first_null_percent,
           sum(if(v IS NULL, b, 0) / all_b) * 100 AS later_null_percent,
           sum(if(v IS NOT NULL AND a = 0, b, 0) / all_b) * 100 AS unseen_percent,
           sum(if(v IS NOT NULL AND a = 1, 1, 0) / all_a) * 100 AS expected_unseen_percent,
           max(abs(b / all_b - a / all_a)) * 100 AS largest_shift
    FROM (SELECT v, count(*) FILTER (early) AS a, count(*) FILTER (NOT early) AS b,
                 (SELECT nullif(count(*), 0) FROM {baseline_table}) AS all_a, (SELECT nullif(count(*), 0) FROM {current_table}) AS all_b
          FROM (SELECT t."{column}" AS v, true AS early FROM {baseline_table} t
                UNION ALL SELECT t."{column}", false FROM {current_table} t)
          GROUP BY v)
    HAVING count(*) > 0
    """


VALUE_FORMATS = "UNION ALL".join(
    _formats_sql(table, field.name)
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema
    if field.dataType.typeName() == "string"
)

DELIVERY_DRIFT = (
    f"WITH delivered AS MATERIALIZED (FROM ({READ_MEDICATION_FILES}) WHERE NOT malformed)"
    + (
        "UNION ALL".join(
            _drift_sql(baseline_table, current_table, column)
            for baseline_table, current_table in _INCREMENTAL_SOURCES.items()
            for column in SOURCE_SCHEMAS[baseline_table].names
        )
    )
)
