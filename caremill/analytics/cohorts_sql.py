"""DuckDB reference queries for testing the cohort, treatment and survival reports."""

from caremill.functions.parsing_sql import time_sql

CASES = """
SELECT lower(patient) AS patient_id, code, min(start)::DATE AS onset FROM conditions
WHERE patient IS NOT NULL AND code IS NOT NULL AND start IS NOT NULL GROUP BY ALL
"""
DISPENSINGS = f"SELECT lower(patient) AS id, reasoncode, code, {time_sql('start')} AS start FROM medications"
TREATMENT_JOIN_CONDITION = "m.id = c.patient_id AND m.reasoncode IN (c.code::VARCHAR, c.code || '.0') AND m.start >= c.onset"

COHORT_ATTRITION = f"""
WITH screened AS (
    SELECT code, EXISTS (FROM patients p WHERE lower(p.patient_id) = c.patient_id) AS known,
           year(onset) - (SELECT year(min({time_sql("birthdate")})) FROM patients p
                          WHERE lower(p.patient_id) = c.patient_id) >= 18 AS grown,
           EXISTS (FROM ({DISPENSINGS}) m WHERE {TREATMENT_JOIN_CONDITION} AND m.start::DATE <= c.onset + 30) AS medicated,
           EXISTS (FROM encounters e WHERE lower(e.patient) = c.patient_id
                   AND e.start::DATE - c.onset BETWEEN 1 AND 90) AS seen
    FROM ({CASES}) c
)
SELECT code, count(*) AS diagnosed, count(*) FILTER (known) AS registered, count(*) FILTER (grown) AS adult,
       count(*) FILTER (grown AND medicated) AS treated,
       count(*) FILTER (grown AND medicated AND seen) AS followed_up
FROM screened GROUP BY code
"""

TIME_TO_TREATMENT = f"""
SELECT c.*, m.start AS treatment_start, m.code AS medication_code, (m.start::DATE - onset)::INTEGER AS days_waited
FROM ({CASES}) c LEFT JOIN ({DISPENSINGS}) m ON {TREATMENT_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY c.patient_id, c.code ORDER BY m.start, m.code) = 1
"""

SURVIVAL_AFTER_ONSET = f"""
WITH deaths AS (
    SELECT lower(patient_id) AS patient_id,
           (max({time_sql("deathdate")}) FILTER (length(deathdate) = 10))::DATE AS death
    FROM patients GROUP BY 1
),
followed AS (
    SELECT code, death <= DATE '2024-12-31' AS dies, (if(dies, death, DATE '2024-12-31') - onset)::INTEGER AS day_no
    FROM ({CASES}) JOIN deaths USING (patient_id)
    WHERE onset <= DATE '2024-12-31' AND (death < onset) IS NOT TRUE
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY day_no) AS survival
FROM (SELECT code, day_no,
             (SELECT count(*) FROM followed o WHERE o.code = f.code AND o.day_no >= f.day_no) AS at_risk,
             count(*) AS deaths
      FROM followed f WHERE dies GROUP BY code, day_no)
"""

CONDITION_INCIDENCE = f"""
WITH lives AS (
    SELECT lower(patient_id) AS patient_id, min({time_sql("birthdate")})::DATE AS birth,
           (max({time_sql("deathdate")}) FILTER (length(deathdate) = 10))::DATE AS death
    FROM patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING birth IS NOT NULL
),
at_risk AS (
    SELECT code, year::INTEGER AS year, onset, greatest(birth, make_date(year, 1, 1)) AS since,
           least(death, onset, make_date(year, 12, 31)) AS until
    FROM (FROM lives, range(2020, 2025) years (year), (SELECT DISTINCT code FROM conditions))
    LEFT JOIN ({CASES}) USING (patient_id, code)
)
SELECT code, year, count(*) FILTER (onset = until) AS new_cases, sum(until - since + 1)::BIGINT AS days_at_risk,
       365250 * new_cases / days_at_risk AS cases_per_1000_years
FROM at_risk WHERE since <= until GROUP BY code, year HAVING new_cases > 0
"""
