SELECT job_id, job_state AS current_state,
    coalesce(staged, 0) AS staged_rows, coalesce(exported, 0) AS exported_rows, coalesce(facts, 0) AS fact_rows,
    coalesce(job_state IN ('to_export', 'to_delete', 'done'), false) AND coalesce(staged, exported, facts) IS NULL
        AS is_lost
FROM {{_current_entries}}
FULL JOIN (SELECT job_id, count(*) AS staged FROM staged_records GROUP BY ALL) USING (job_id)
FULL JOIN (SELECT job_id, count(*) AS exported FROM {{conform_by_name}} GROUP BY ALL) USING (job_id)
FULL JOIN (SELECT job_id, count(*) AS facts FROM observations GROUP BY ALL) USING (job_id)
WHERE job_id IS NOT NULL
