SELECT * FROM staged_records
WHERE job_id IN (SELECT job_id FROM {{_current_entries}} WHERE job_state = 'to_export')
