"""DuckDB reference query for medication file parsing, used by the tests."""

from caremill.sources.schemas import MEDICATIONS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_COLUMNS = ", ".join(
    f"nullif(l.fields[list_position(h.names, '{name}')], '') AS {name}"
    for name in MEDICATIONS.names
)

READ_MEDICATION_FILES = rf"""
WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM medication_files
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
                  CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                  FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
              ] END AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
          FROM split)
),
headers AS (
    SELECT file_id, [lower(f) FOR f IN fields] AS names FROM parsed WHERE line_no = 1 AND fields IS NOT NULL
)
SELECT file_id, line_no, {_COLUMNS}, len(l.fields) IS DISTINCT FROM len(h.names) AS malformed
FROM parsed l JOIN headers h USING (file_id)
WHERE line_no > 1 AND line <> ''
"""
