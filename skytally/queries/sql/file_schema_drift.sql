WITH fact AS (SELECT list(column_name) AS names FROM expected_columns WHERE column_no <= 37),
records AS (
    SELECT file_path, list_distinct([lower(key) FOR key IN json_keys(record)]) AS keys
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END AS record FROM export_rows)
    WHERE json_type(record) = 'OBJECT'
), present AS (
    SELECT file_path, column_name, count(*) AS affected_rows
    FROM (SELECT file_path, unnest(keys) AS column_name FROM records)
    GROUP BY ALL
), wanted AS (
    SELECT file_path, unnest((SELECT names FROM fact)) AS column_name, count(*) AS affected_rows
    FROM records GROUP BY file_path
)
SELECT file_path, column_name, 'extra' AS drift, affected_rows
FROM present ANTI JOIN wanted USING (file_path, column_name)
UNION ALL
SELECT file_path, column_name, 'missing', affected_rows
FROM wanted ANTI JOIN present USING (file_path, column_name)
