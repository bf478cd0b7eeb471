"""DuckDB reference queries for raw source profiling, used by the tests."""

from caremill.sources.schemas import SOURCE_SCHEMAS

_FOREIGN_KEYS = [
    ("symptoms", "patient", "patients", "patient_id"),
    ("medications", "patient", "patients", "patient_id"),
    ("conditions", "patient", "patients", "patient_id"),
    ("encounters", "patient", "patients", "patient_id"),
    ("medications", "encounter", "encounters", "id"),
    ("conditions", "encounter", "encounters", "id"),
    ("patient_gender", "id", "patients", "patient_id"),
]


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    text_expr = "v" if is_text else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS source, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(max(n) FILTER (v IS NULL), 0) AS null_count, count(v) AS distinct_count,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
           if({is_text}, coalesce(max(n) FILTER ({text_expr} = ''), 0), NULL) AS empty_count,
           max(length({text_expr}))::INTEGER AS max_length,
           first({text_expr} ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value
    FROM (SELECT t."{column}" AS v, count(*) AS n FROM {table} t GROUP BY 1)
    """


def _lower_ids_sql(columns: list[str]) -> str:
    id_columns = ("patient_id", "id", "patient", "encounter")
    return ", ".join(
        f"lower({name})" if name in id_columns else f't."{name}"' for name in columns
    )


COLUMN_PROFILE = "UNION ALL".join(
    _profile_sql(table, field.name, field.dataType.typeName() == "string")
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema
)

SOURCE_DUPLICATE_COUNTS = "UNION ALL".join(f"""
    SELECT '{table}' AS source, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_lower_ids_sql(schema.names)} FROM {table} t))
               AS duplicate_rows_lower_ids
    FROM {table}
    """ for table, schema in SOURCE_SCHEMAS.items())

REFERENTIAL_INTEGRITY = "UNION ALL".join(f"""
    SELECT '{table}.{column}' AS link, count(*) AS row_count, count(*) - count(v) AS null_rows,
           count(v) FILTER (same) AS exact_rows, count(v) FILTER (alike AND NOT same) AS case_only_rows,
           count(v) FILTER (NOT alike) AS orphan_rows, count(DISTINCT lower(v)) FILTER (NOT alike) AS orphan_ids
    FROM (SELECT c.{column} AS v, EXISTS (FROM {parent} p WHERE p.{key} = c.{column}) AS same,
                 EXISTS (FROM {parent} p WHERE lower(p.{key}) = lower(c.{column})) AS alike
          FROM {table} c)
    """ for table, column, parent, key in _FOREIGN_KEYS)

INTEGER_CAST_LOSSES = r"""
WITH texts AS (
    SELECT 'patients.fips' AS field, fips AS v FROM patients
    UNION ALL SELECT 'medications.reasoncode', reasoncode FROM medications
)
SELECT field,
       CASE WHEN v IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(v, ' *[+-]?\d+(\.\d+)? *') THEN 'not_a_number'
            WHEN try_cast(split_part(trim(v), '.', 1) AS INTEGER) IS NULL THEN 'overflow'
            WHEN regexp_matches(v, '\.0*[1-9]') THEN 'truncated' ELSE 'exact' END AS outcome,
       count(*) AS row_count, count(DISTINCT v) AS value_count
FROM texts GROUP BY ALL
UNION ALL
SELECT 'encounters.reasoncode',
       CASE WHEN reasoncode IS NULL THEN 'missing'
            WHEN NOT isfinite(reasoncode) THEN 'not_a_number'
            WHEN trunc(reasoncode) NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
            WHEN trunc(reasoncode) <> reasoncode THEN 'truncated' ELSE 'exact' END,
       count(*), count(DISTINCT reasoncode)
FROM encounters GROUP BY ALL
"""

CODE_DICTIONARY = """
WITH coded AS (
    SELECT 'conditions' AS source, code::VARCHAR AS code, description FROM conditions
    UNION ALL SELECT 'medications', code, description FROM medications
    UNION ALL SELECT 'encounters', code::VARCHAR, description FROM encounters
),
preferred AS (
    SELECT source, code, first(description ORDER BY n DESC, description) AS preferred_description
    FROM (SELECT source, code, description, count(description) AS n FROM coded GROUP BY ALL)
    GROUP BY ALL
)
SELECT source, code, preferred_description, count(DISTINCT description) AS description_count,
       count(*) AS row_count,
       count(*) FILTER (description IS NULL OR description <> preferred_description) AS deviating_rows
FROM coded JOIN preferred USING (source, code) GROUP BY ALL
"""
