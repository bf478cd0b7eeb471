"""DuckDB reference queries for testing the medication reports. Intervals are expanded to one row per day."""

from caremill.functions.parsing_sql import amount_sql, time_sql

_START = time_sql("start")
_STOP = time_sql("stop")

DEDUPLICATE_MEDICATIONS = f"""
SELECT * REPLACE ({_START} AS start, {_STOP} AS stop)
FROM (SELECT *, count(*) AS copies FROM medications GROUP BY ALL)
"""

MEDICATIONS_OVER_TIME = f"""
SELECT description, start AS start_time, count(*) AS record_count
FROM ({DEDUPLICATE_MEDICATIONS}) WHERE description IS NOT NULL AND start IS NOT NULL GROUP BY ALL
"""

MEDICATION_CATALOG = f"""
SELECT description, count(DISTINCT code) AS code_count, count(DISTINCT lower(patient)) AS patient_count,
       min({_START}) AS first_start, max({_START}) AS last_start
FROM medications GROUP BY description
"""

MEDICATION_MONTHLY_TREND = f"""
WITH points AS (SELECT *, date_trunc('month', start_time)::DATE AS month FROM ({MEDICATIONS_OVER_TIME})),
firsts AS (SELECT min(month) AS month FROM points GROUP BY description)
SELECT month, sum(record_count)::BIGINT AS record_count, count(DISTINCT description) AS medication_count,
       (SELECT count(*) FROM firsts f WHERE f.month = p.month) AS new_count,
       (SELECT count(*) FROM firsts f WHERE f.month <= p.month) AS cumulative_count
FROM points p GROUP BY month
"""

TOP_MEDICATIONS_BY_REASON = """
WITH uses AS (
    SELECT DISTINCT reasondescription AS reason, code, lower(patient) AS id FROM medications
    WHERE reasondescription IS NOT NULL AND code IS NOT NULL AND patient IS NOT NULL
)
SELECT reason, (row_number() OVER (PARTITION BY reason ORDER BY patient_count DESC, code))::INTEGER AS place,
       code, patient_count, 100 * patient_count / reach AS percentage
FROM (SELECT reason, code, count(*) AS patient_count FROM uses GROUP BY ALL)
JOIN (SELECT reason, count(DISTINCT id) AS reach FROM uses GROUP BY ALL) USING (reason)
QUALIFY place <= 3
"""

_COVERED_DAYS = f"""(
SELECT DISTINCT patient_id, code, first_day + unnest(range(greatest(last_day - first_day, 0) + 1))::INTEGER AS day
FROM (SELECT lower(patient) AS patient_id, code, ({_START})::DATE AS first_day, ({_STOP})::DATE AS last_day
      FROM medications)
WHERE patient_id IS NOT NULL AND code IS NOT NULL AND first_day IS NOT NULL
)"""

MEDICATION_EPISODES = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, code ORDER BY day) - 1 AS gap FROM {_COVERED_DAYS}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id, code ORDER BY day) AS episode FROM gaps
)
SELECT patient_id, code, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS covered_days,
       count(*) / (max(day) - min(day) + 1) AS coverage
FROM numbered GROUP BY patient_id, code, episode
"""

CONCURRENT_MEDICATIONS = f"""
SELECT patient_id, max(codes)::INTEGER AS peak_count, first(day ORDER BY codes DESC, day) AS peak_day,
       count(*)::INTEGER AS covered_days, (count(*) FILTER (codes >= 5))::INTEGER AS days_five_or_more
FROM (SELECT patient_id, day, count(*) AS codes FROM {_COVERED_DAYS} GROUP BY ALL) GROUP BY patient_id
"""

MEDICATION_SPEND_BY_PAYER = f"""
SELECT payer, year(start)::INTEGER AS start_year, count(*) AS record_count,
       coalesce(sum(billed), 0)::DECIMAL(28, 2) AS total_cost, count(*) - count(billed) AS unreadable_count,
       count(*) FILTER (abs(billed - price * units) > 0.01) AS mismatch_count
FROM (SELECT payer, start, {amount_sql("totalcost")} AS billed, {amount_sql("base_cost")} AS price,
             {amount_sql("dispenses")} AS units
      FROM ({DEDUPLICATE_MEDICATIONS}))
GROUP BY ALL
"""
