WITH lines AS (
    SELECT list_file, line_no, regexp_replace(line_text, '\r$', '') AS line, '("(?:[^"]|"")*"|[^,]*)' AS field
    FROM location_lines WHERE line_no > 1 AND line <> ''
), split AS (
    SELECT list_file, line_no,
        [regexp_extract(line, '^' || field || ',' || field || ',' || field || '$', 1),
         regexp_extract(line, '^' || field || ',' || field || ',' || field || '$', 2),
         regexp_extract(line, '^' || field || ',' || field || ',' || field || '$', 3)] AS quoted,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN quoted] AS fields
    FROM lines
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN f::DOUBLE END FOR f IN fields]
            AS numbers,
        coalesce(fields[1] <> '' AND abs(numbers[2]) <= 90 AND abs(numbers[3]) <= 180, false) AS is_valid
    FROM split
)
SELECT list_file, line_no,
    CASE WHEN is_valid THEN fields[1] END AS name,
    CASE WHEN is_valid THEN numbers[2] END AS lat,
    CASE WHEN is_valid THEN numbers[3] END AS lon,
    is_valid
FROM typed
