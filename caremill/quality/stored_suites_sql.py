"""DuckDB reference queries for the stored suite results, used by the tests."""

from caremill.sources.schemas import SOURCE_SCHEMAS


def column_stats_sql(
    suite_table: str, suite_column: str, relation: str, column: str
) -> str:
    """Build SQL for the row, null and duplicate counts of ``column`` in ``relation``.

    ``suite_table`` and ``suite_column`` are the names that suites use to reference the column.
    """
    return f"""
    SELECT '{suite_table}' AS source_table, '{suite_column}' AS name, coalesce(sum(n), 0) AS elements,
           coalesce(sum(n) FILTER (v IS NULL), 0) AS missing,
           coalesce(sum(n) FILTER (v IS NOT NULL AND n > 1), 0) AS repeated
    FROM (SELECT t."{column}" AS v, count(*) AS n FROM {relation} t GROUP BY 1)
    """


SUITE_RESULTS = """
WITH documents AS (
    SELECT suite_name, source_table, document, json_type(document, '$.expectations') = 'ARRAY' AS readable
    FROM (SELECT *, if(json_valid(suite_json), suite_json, NULL) AS document FROM expectation_suites)
),
entries AS (
    SELECT suite_name, source_table, check_no, entry ->> '$.expectation_type' AS expectation_type,
           entry ->> '$.kwargs.column' AS column_name
    FROM (SELECT *, unnest(json_extract(document, '$.expectations[*]')) AS entry,
                 generate_subscripts(json_extract(document, '$.expectations[*]'), 1)::INTEGER AS check_no
          FROM documents WHERE readable)
),
measured AS (
    SELECT e.*, elements, CASE expectation_type WHEN 'expect_column_values_to_not_be_null' THEN missing
                                                WHEN 'expect_column_values_to_be_unique' THEN repeated
                          END::BIGINT AS unexpected_count
    FROM entries e LEFT JOIN ({figures}) f
        ON f.source_table = e.source_table AND f.name = lower(e.column_name)
)
SELECT suite_name, check_no, expectation_type, column_name,
       if(unexpected_count IS NULL, NULL, elements)::BIGINT AS element_count, unexpected_count,
       CASE sign(unexpected_count) WHEN 0 THEN 'passed' WHEN 1 THEN 'failed' ELSE 'error' END AS status
FROM measured
UNION ALL SELECT suite_name, 0, NULL, NULL, NULL, NULL, 'error' FROM documents WHERE readable IS NOT TRUE
"""

RUN_STORED_SUITES = SUITE_RESULTS.format(
    figures="UNION ALL".join(
        column_stats_sql(table, name, table, name)
        for table, schema in SOURCE_SCHEMAS.items()
        for name in schema.names
    )
)


def _candidate_checks_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS source, '{column}' AS column_name, 'not_null' AS expectation,
           count(*) - count(t."{column}") AS unexpected_count, count(*) AS judged
    FROM {table} t
    UNION ALL SELECT '{table}', '{column}', 'unique', count(*) FILTER (n > 1), count(*)
    FROM (SELECT count(*) OVER (PARTITION BY t."{column}") AS n FROM {table} t WHERE t."{column}" IS NOT NULL)
    """


_CANDIDATE_CHECKS = "UNION ALL".join(
    _candidate_checks_sql(table, column)
    for table, schema in SOURCE_SCHEMAS.items()
    for column in schema.names
)

SUGGESTED_CHECKS = f"""
SELECT * EXCLUDE (judged), 100 * unexpected_count / judged AS unexpected_percent
FROM ({_CANDIDATE_CHECKS}) WHERE judged > 0 AND 20 * unexpected_count <= judged
"""
