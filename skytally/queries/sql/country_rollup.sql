SELECT
    CASE grouping(country, location_name, month_start)
        WHEN 0 THEN 'month' WHEN 1 THEN 'location' WHEN 3 THEN 'country' ELSE 'total' END AS rollup_level,
    country, location_name, month_start, count(*) AS readings, count(DISTINCT location_name) AS location_count,
    avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (SELECT *, date_trunc('month', api_timestamp)::DATE AS month_start FROM observations)
WHERE api_timestamp IS NOT NULL
GROUP BY ROLLUP (country, location_name, month_start)
