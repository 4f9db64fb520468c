SELECT run_id,
    count(DISTINCT entry_id) FILTER (job_state = 'to_delete') AS records_written,
    count(DISTINCT job_id) FILTER (job_state = 'to_delete') AS exported_jobs,
    count(DISTINCT job_id) FILTER (job_state = 'export_failed') AS failed_jobs,
    count(DISTINCT job_id) FILTER (job_state = 'to_export') AS requeued_jobs,
    records_written > 0 AS wrote_output,
    min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM job_ledger WHERE starts_with(run_id, 'export_')
GROUP BY run_id
