SELECT *, row_number() OVER (PARTITION BY site, metric ORDER BY ts) AS sort_position
FROM (SELECT DISTINCT * FROM gauge_samples)
WHERE ts BETWEEN '2024-01-17 06:00:00' AND '2024-01-17 12:00:00'
    AND metric IN ('staged_record_count', 'fact_row_count')
