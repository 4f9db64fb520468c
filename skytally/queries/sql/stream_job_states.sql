SELECT job_id, entry_id, job_state, run_id, logged_at, reason, first_logged_at, ever_failed
FROM {{_current_entries}}
JOIN (
    SELECT job_id, min(logged_at) AS first_logged_at,
        bool_or(job_state IN ('fetch_failed', 'export_failed')) AS ever_failed
    FROM job_ledger GROUP BY job_id
) USING (job_id)
