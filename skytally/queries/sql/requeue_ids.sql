SELECT job_id, job_state, 'write failed' AS reason FROM {{_current_entries}} WHERE job_state = 'to_export'
