"""Brute-force DuckDB reference queries for testing the condition reports."""

from caremill.plans.standardize_sql import STANDARDIZE_PATIENTS

_DIAGNOSED = """
SELECT DISTINCT lower(patient) AS id, code FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL
"""

CONDITION_PREVALENCE = f"""
WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY race, sex) AS population
    FROM (SELECT DISTINCT patient_id, race, sex FROM ({STANDARDIZE_PATIENTS}) WHERE patient_id IS NOT NULL)
)
SELECT code, race, sex, count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (stop IS NULL) AS unresolved_count, population,
       100 * patient_count / population AS percentage
FROM people JOIN conditions ON lower(patient) = patient_id WHERE code IS NOT NULL
GROUP BY code, race, sex, population
"""

COMORBIDITY_PAIRS = f"""
WITH diagnosed AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM ({_DIAGNOSED}))
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_count, a.n AS a_count, b.n AS b_count,
       count(*) * (SELECT count(DISTINCT id) FROM diagnosed) / (a.n * b.n) AS lift
FROM diagnosed a JOIN diagnosed b ON a.id = b.id AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n HAVING count(*) >= 2
"""

FREQUENT_CONDITION_SETS = f"""
WITH RECURSIVE diagnosed AS ({_DIAGNOSED}),
everyone AS (SELECT count(DISTINCT id) AS n FROM diagnosed),
subsets(id, codes, set_size, last_code) AS (
    SELECT id, code::VARCHAR, 1, code FROM diagnosed
    UNION ALL
    SELECT s.id, s.codes || ',' || d.code, set_size + 1, d.code
    FROM (FROM subsets QUALIFY count(*) OVER (PARTITION BY codes) >= 3) s
    JOIN diagnosed d ON d.id = s.id AND d.code > s.last_code
)
SELECT codes, set_size, count(*) AS patient_count, count(*) / (FROM everyone) AS support
FROM subsets GROUP BY codes, set_size HAVING count(*) >= greatest(3, ceil((FROM everyone) / 2000))
"""
