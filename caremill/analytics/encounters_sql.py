"""DuckDB reference queries for testing the encounter reports."""

FLAGGED_STAYS = """
WITH stays AS (
    SELECT DISTINCT lower(patient) AS patient_id, organization, start, stop FROM encounters
    WHERE lower(encounterclass) = 'inpatient' AND patient IS NOT NULL AND stop > start
)
SELECT *, EXISTS (FROM stays o WHERE o.patient_id = s.patient_id
                  AND o.start BETWEEN s.stop AND s.stop + INTERVAL 720 HOURS) AS readmitted
FROM stays s
"""

READMISSION_RATES = f"""
SELECT organization AS facility_id, year(stop)::INTEGER AS discharge_year, count(*) AS stay_count,
       count(*) FILTER (readmitted) AS readmitted_count, 100 * readmitted_count / stay_count AS percentage
FROM ({FLAGGED_STAYS}) GROUP BY 1, 2
"""

FACILITY_DAILY_CENSUS = """
SELECT organization AS facility_id, midnight::DATE AS census_date, count(DISTINCT lower(patient)) AS patient_count
FROM encounters
JOIN generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) days(midnight)
    ON midnight >= start AND midnight < stop
WHERE lower(encounterclass) = 'inpatient' AND patient IS NOT NULL AND organization IS NOT NULL
GROUP BY ALL
"""

ENCOUNTER_COST_ROLLUP = """
SELECT (3 - grouping(start_year) - grouping(facility_id) - grouping(encounter_type))::INTEGER AS level,
       start_year, facility_id, encounter_type, count(*) AS encounter_count,
       count(DISTINCT lower(patient)) AS patient_count,
       sum(total_claim_cost) FILTER (isfinite(total_claim_cost)) AS allowed_amount,
       sum(payer_coverage) FILTER (isfinite(payer_coverage)) AS paid_amount
FROM (SELECT DISTINCT *, year(start)::INTEGER AS start_year, organization AS facility_id,
             lower(encounterclass) AS encounter_type
      FROM encounters)
GROUP BY ROLLUP (start_year, facility_id, encounter_type)
"""

PATIENT_COST_DECILES = """
WITH costs AS (
    SELECT sum(total_claim_cost) AS cost FROM (SELECT DISTINCT * FROM encounters)
    WHERE patient IS NOT NULL AND isfinite(total_claim_cost) AND total_claim_cost > 0 GROUP BY lower(patient)
)
SELECT decile::INTEGER AS decile, count(*) AS patient_count, sum(cost) AS total_cost, min(cost) AS min_cost,
       max(cost) AS max_cost, 100 * sum(cost) / (SELECT sum(cost) FROM costs) AS percentage
FROM (SELECT cost, 10 * (row_number() OVER (ORDER BY cost DESC) - 1) // count(*) OVER () + 1 AS decile FROM costs)
GROUP BY decile
"""
