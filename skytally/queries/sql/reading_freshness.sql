WITH aged AS (
    SELECT *, (epoch_us(processed_at) - epoch_us(api_timestamp)) / 1e6 AS age,
        count(DISTINCT job_id) OVER (PARTITION BY location_name, api_timestamp) AS jobs
    FROM observations WHERE api_timestamp IS NOT NULL
)
SELECT location_name, count(*) AS readings, avg(age) AS avg_age_seconds, max(age) AS max_age_seconds,
    count(*) FILTER (strftime(api_timestamp, '%Y%m%d') <> job_id[:8]) AS other_day_readings,
    count(DISTINCT api_timestamp) FILTER (jobs >= 3) AS stuck_times
FROM aged GROUP BY location_name
