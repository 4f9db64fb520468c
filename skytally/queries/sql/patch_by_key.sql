WITH last_patches AS (
    SELECT * FROM record_patches
    WHERE job_id IS NOT NULL AND field_name IN ('temperature', 'wind_speed', 'wind_gust')
    QUALIFY row_number() OVER (PARTITION BY job_id, field_name ORDER BY patch_id DESC) = 1
), changes AS (
    SELECT job_id AS target, map_from_entries(list((field_name, new_value))) AS change
    FROM last_patches GROUP BY job_id
), records AS (
    SELECT *, CASE WHEN seq = min(seq) OVER (PARTITION BY job_id) THEN job_id END AS target FROM staged_records
)
SELECT seq, coalesce(job_id, target) AS job_id, location_name,
    CASE WHEN map_contains(change, 'temperature') THEN change['temperature'] ELSE temperature END AS temperature,
    CASE WHEN map_contains(change, 'wind_speed') THEN change['wind_speed'] ELSE wind_speed END AS wind_speed,
    CASE WHEN map_contains(change, 'wind_gust') THEN change['wind_gust'] ELSE wind_gust END AS wind_gust,
    change IS NOT NULL AS was_patched
FROM records FULL JOIN changes USING (target)
