WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(logged_at)), date_trunc('hour', max(logged_at)), INTERVAL 1 HOUR
    )) + INTERVAL 1 HOUR AS as_of
    FROM job_ledger
), queues AS (
    SELECT as_of, unnest(['to_fetch', 'to_export', 'to_delete', 'export_failed']) AS job_state FROM hours
), states AS (
    SELECT * FROM hours JOIN job_ledger ON logged_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, job_id ORDER BY entry_id DESC) = 1
)
SELECT as_of, job_state, count(job_id) AS jobs, min(logged_at) AS oldest_since
FROM queues LEFT JOIN states USING (as_of, job_state)
GROUP BY ALL
