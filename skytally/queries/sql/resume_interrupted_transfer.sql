SELECT unnest(['after_write', 'after_log', 'after_purge']) AS stop_point, job_id,
    count(*) FILTER (is_exported) AS exported_rows, count(*) FILTER (stays) AS staged_rows, job_state
FROM {{_records_after_transfer}} FULL JOIN {{_states_after_transfer}} USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id, job_state
