SELECT * FROM job_ledger
WINDOW job AS (PARTITION BY job_id)
QUALIFY arg_max(job_state, entry_id) OVER job NOT IN ('done', 'fetch_failed')
    OR max(logged_at) OVER job >= TIMESTAMP '2024-01-17 12:00:00'
    OR max(entry_id) OVER job = (SELECT max(entry_id) FROM job_ledger)
