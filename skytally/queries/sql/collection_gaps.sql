WITH slots AS (
    SELECT DISTINCT job_id[13:] AS location_name, try_strptime(job_id[:11], '%Y%m%d_%H') AS slot
    FROM observations WHERE regexp_matches(job_id, '^\d{8}_\d\d_') AND slot IS NOT NULL
)
SELECT location_name, slot + INTERVAL 1 HOUR AS gap_start,
    lead(slot) OVER in_order - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', slot, lead(slot) OVER in_order) - 1 AS missing_hours
FROM slots
WINDOW in_order AS (PARTITION BY location_name ORDER BY slot)
QUALIFY missing_hours > 0
