WITH moves AS (
    SELECT lag(job_state) OVER in_order AS from_state, job_state AS to_state,
        (epoch_us(logged_at) - epoch_us(lag(logged_at) OVER in_order)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM job_ledger)
    WINDOW in_order AS (PARTITION BY job_id ORDER BY entry_id)
)
SELECT from_state, to_state, count(*) AS moves, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
    to_state = 'to_fetch' OR concat(from_state, '>', to_state) IN (
        'to_fetch>to_export', 'to_fetch>fetch_failed', 'to_export>to_export', 'to_export>to_delete',
        'to_export>export_failed', 'export_failed>to_export', 'to_delete>done'
    ) AS is_allowed
FROM moves GROUP BY from_state, to_state
