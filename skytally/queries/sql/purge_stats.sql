SELECT run_id, count(DISTINCT entry.job_id) AS queued_jobs, count(DISTINCT seq) AS deleted_rows,
    queued_jobs - count(DISTINCT record.job_id) AS absent_jobs
FROM job_ledger AS entry
LEFT JOIN staged_records AS record ON record.job_id = entry.job_id AND seq = staged_seq
WHERE job_state = 'to_delete'
GROUP BY run_id
