WITH queues (metric, job_state) AS (
    VALUES ('fetch_queue_length', 'to_fetch'), ('export_queue_length', 'to_export'),
        ('delete_queue_length', 'to_delete'), ('failed_queue_length', 'export_failed')
), gauges AS (
    SELECT metric, count(job_id)::DOUBLE AS gauge_value
    FROM queues LEFT JOIN {{_current_entries}} USING (job_state)
    GROUP BY metric
    UNION ALL
    FROM {{table_row_counts}}
)
SELECT metric, TIMESTAMP '2024-01-17 12:00:30' AS ts, gauge_value FROM gauges
