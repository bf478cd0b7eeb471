"""Brute-force DuckDB reference queries for testing similar patient pairs and identity clusters."""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single-byte codes.
SIMILAR_PATIENT_PAIRS = """
WITH people AS (
    SELECT DISTINCT lower(patient_id) AS id, birthdate,
           regexp_extract_all(lower(translate("first" || ' ' || "last", '0123456789', '')), '(?s).') AS name
    FROM patients
),
pairs AS (
    SELECT a.id AS patient_id_a, b.id AS patient_id_b, a.name AS one, b.name AS other,
           list_distinct(a.name || b.name) AS letters
    FROM people a JOIN people b ON a.birthdate = b.birthdate AND a.id < b.id
    WHERE a.name IS NOT NULL AND b.name IS NOT NULL
)
SELECT patient_id_a, patient_id_b,
       min(levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN one], ''),
                       array_to_string([chr(list_position(letters, c)) FOR c IN other], '')))::INTEGER AS distance
FROM pairs GROUP BY patient_id_a, patient_id_b HAVING distance <= 2
"""

PATIENT_IDENTITY_CLUSTERS = """
WITH RECURSIVE holders AS (
    SELECT lower(patient_id) AS id, unnest([1, 2, 3]) AS kind, unnest([ssn, passport, drivers]) AS number
    FROM patients WHERE patient_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM holders a JOIN holders b USING (kind, number)
    WHERE number NOT IN ('', '000-00-0000')
),
reach(patient_id, reached) AS (
    SELECT id, id FROM holders
    UNION SELECT patient_id, other FROM reach JOIN links ON reached = one
)
SELECT patient_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
