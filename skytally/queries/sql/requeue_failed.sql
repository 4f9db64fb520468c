SELECT job_id, reason,
    (SELECT count(DISTINCT entry_id) FROM job_ledger WHERE job_id = entry.job_id AND job_state = 'export_failed')
        AS failures,
    (SELECT count(*) FROM staged_records WHERE job_id = entry.job_id) AS staged_rows,
    CASE WHEN job_id IN (SELECT job_id FROM staged_records) THEN 'to_export' ELSE 'export_failed' END
        AS state_after
FROM {{_current_entries}} AS entry
WHERE job_state = 'export_failed'
