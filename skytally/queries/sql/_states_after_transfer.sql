-- Each job's state after one clean transfer.
SELECT job_id,
    CASE WHEN outcome = 'successful' OR job_state = 'to_delete' THEN 'done'
        WHEN outcome IS NOT NULL THEN 'export_failed' ELSE job_state END AS job_state
FROM {{_current_entries}} LEFT JOIN {{export_outcomes}} USING (job_id)
