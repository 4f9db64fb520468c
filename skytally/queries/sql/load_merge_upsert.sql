SELECT * EXCLUDE (load_seq, file_path, row_no),
    CASE
        WHEN file_path IS NULL THEN 'kept'
        WHEN job_id IN (SELECT job_id FROM observations) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM {{merge_upsert}}
