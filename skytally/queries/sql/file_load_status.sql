WITH history AS (SELECT DISTINCT * FROM load_history),
files AS (SELECT file_path, file_size, modified_at, count(*) AS row_count FROM export_rows GROUP BY ALL)
SELECT files.*,
    CASE
        WHEN bool_or(history.file_size = files.file_size AND history.modified_at = files.modified_at)
            THEN 'loaded'
        WHEN count(loaded_at) > 0 THEN 'changed'
        ELSE 'new'
    END AS load_status,
    count(loaded_at) AS past_loads, max(loaded_at) AS last_loaded_at
FROM files LEFT JOIN history ON history.file_path = files.file_path
GROUP BY ALL
