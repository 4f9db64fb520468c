WITH later AS (
    UNPIVOT (
        SELECT count(*) FILTER (job_state = 'to_fetch') AS fetch_queue_length,
            count(*) FILTER (job_state = 'to_export') AS export_queue_length,
            count(*) FILTER (job_state = 'to_delete') AS delete_queue_length,
            count(*) FILTER (job_state = 'export_failed') AS failed_queue_length,
            (SELECT count(*) FROM {{_records_after_transfer}} WHERE stays) AS staged_record_count,
            (SELECT count(*) FROM observations) AS fact_row_count
        FROM {{_states_after_transfer}}
    ) ON COLUMNS(*) INTO NAME metric VALUE gauge_value
), own AS (
    SELECT 'local' AS site, * FROM {{sample_metrics}}
    UNION ALL
    SELECT 'local', metric, TIMESTAMP '2024-01-17 12:20:00', gauge_value FROM later
), samples AS (
    FROM own UNION FROM gauge_samples ANTI JOIN own USING (site, metric, ts)
), shown AS (
    FROM samples WHERE ts BETWEEN '2024-01-17 06:20:00' AND '2024-01-17 12:20:00'
)
SELECT 'latest' AS panel, site, metric, max(ts) AS ts, arg_max(gauge_value, ts) AS gauge_value FROM shown
WHERE gauge_value IS NOT NULL
    AND metric IN ('fetch_queue_length', 'export_queue_length', 'delete_queue_length', 'failed_queue_length')
GROUP BY site, metric
UNION ALL
SELECT 'series', * FROM shown WHERE metric IN ('staged_record_count', 'fact_row_count')
UNION ALL
SELECT 'alert', site, metric, min(ts), max(gauge_value)
FROM (
    FROM samples WHERE metric <> 'fact_row_count' AND gauge_value IS NOT NULL
    QUALIFY min(gauge_value) OVER (PARTITION BY site, metric ORDER BY ts DESC) >= 80
)
GROUP BY site, metric
