SELECT * FROM gauge_samples
WHERE ts BETWEEN '2024-01-17 06:00:00' AND '2024-01-17 12:00:00' AND gauge_value IS NOT NULL
    AND metric IN ('fetch_queue_length', 'export_queue_length', 'delete_queue_length', 'failed_queue_length')
QUALIFY row_number() OVER (PARTITION BY site, metric ORDER BY ts DESC) = 1
