SELECT file_path, file_size, modified_at,
    count(*) FILTER (is_accepted AND is_loaded IS NULL) AS appended_rows,
    (is_loaded IS NULL)::BIGINT AS history_added
FROM {{_judged_rows}}
LEFT JOIN (SELECT DISTINCT file_path, file_size, modified_at, true AS is_loaded FROM load_history)
    USING (file_path, file_size, modified_at)
GROUP BY file_path, file_size, modified_at, is_loaded
