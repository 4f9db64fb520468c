SELECT entry.job_id, job_state AS state_before,
    CASE WHEN job_state <> 'to_fetch' THEN job_state WHEN succeeded THEN 'to_export' ELSE 'fetch_failed' END
        AS state_after,
    CASE WHEN job_state = 'to_fetch' AND succeeded THEN response_id END AS response_id
FROM {{_current_entries}} AS entry
LEFT JOIN {{fetch_observations}} USING (run_id, job_id)
