"""DuckDB reference queries used to test symptom parsing and pivoting."""

CATEGORIES = "('Rash', 'Joint Pain', 'Fatigue', 'Fever')"

PEAK_SCORE_AGGS = """
max(symptom_value) FILTER (symptom_name = 'Rash') AS rash,
max(symptom_value) FILTER (symptom_name = 'Joint Pain') AS joint_pain,
max(symptom_value) FILTER (symptom_name = 'Fatigue') AS fatigue,
max(symptom_value) FILTER (symptom_name = 'Fever') AS fever
"""

GROUP_COLUMNS = """
lower(patient) AS patient_id, gender, race, ethnicity,
age_begin AS observations_age_start, age_end AS observations_age_end
"""


def explode_symptoms_sql(source: str = "symptoms") -> str:
    """Return a subquery that explodes each symptom string in ``source`` into one row per token."""
    return f"""(
    SELECT *, regexp_extract(piece, '([^:]+):([0-9]+)', 1) AS symptom_name,
           try_cast(regexp_extract(piece, '([^:]+):([0-9]+)', 2) AS INTEGER) AS symptom_value
    FROM (SELECT *, unnest(string_split(s.symptoms, ';')) AS piece,
                 generate_subscripts(string_split(s.symptoms, ';'), 1)::INTEGER AS piece_no
          FROM {source} s)
    )"""


def column_name_sql(symptom: str) -> str:
    """Return a SQL expression that builds the pivot column name from the row's pathology and ``symptom``."""
    raw_name = f"lower(coalesce(pathology, 'null') || '_' || {symptom})"
    return (
        f"regexp_replace(regexp_replace({raw_name}, '[()]', '', 'g'), '[ -]', '_', 'g')"
    )


PATIENT_PEAK_SCORES = f"""
SELECT lower(patient) AS patient_id, {PEAK_SCORE_AGGS} FROM {explode_symptoms_sql()} WHERE patient IS NOT NULL GROUP BY 1
"""

SYMPTOM_PAIRS = f"""
SELECT lower(patient) AS patient_id, pathology AS result, piece_no, symptom_name, symptom_value
FROM {explode_symptoms_sql()} WHERE symptom_value IS NOT NULL
"""

SYMPTOM_PROFILE = f"SELECT {GROUP_COLUMNS}, {PEAK_SCORE_AGGS} FROM {explode_symptoms_sql()} GROUP BY ALL"

SYMPTOM_PROFILE_BY_PATHOLOGY = f"""
SELECT {GROUP_COLUMNS}, {column_name_sql("symptom_name")} AS column_name, max(symptom_value) AS value
FROM {explode_symptoms_sql()} WHERE symptom_name IN {CATEGORIES} AND symptom_value IS NOT NULL
GROUP BY ALL
"""

PATHOLOGY_COLUMN_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM (SELECT pathology, symptom, {column_name_sql("symptom")} AS column_name, count(*) AS row_count
      FROM (SELECT pathology, unnest(['Rash', 'Joint Pain', 'Fatigue', 'Fever']) AS symptom
            FROM symptoms s WHERE s.symptoms IS NOT NULL)
      GROUP BY ALL)
"""
