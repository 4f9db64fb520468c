SELECT job_id, count(seq) AS staged_rows,
    count(*) FILTER (NOT json_valid(raw_response)) AS rejected_rows,
    CASE WHEN staged_rows = 0 THEN 'missing' WHEN rejected_rows > 0 THEN 'unconvertible' ELSE 'successful' END
        AS outcome
FROM {{_current_entries}} LEFT JOIN staged_records USING (job_id)
WHERE job_state = 'to_export'
GROUP BY job_id
