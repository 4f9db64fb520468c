WITH places AS (
    SELECT * FROM locations WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY location_id DESC) = 1
), slots AS (
    SELECT *, unnest(range(TIMESTAMP '2024-01-17', TIMESTAMP '2024-01-19', INTERVAL 1 HOUR)) AS slot FROM places
)
SELECT strftime(slot, '%Y%m%d_%H_') || name AS job_id, name AS location_name, lat, lon,
    strftime(slot, '%Y-%m-%dT%H:%M:%S+00:00') AS exec_time
FROM slots
