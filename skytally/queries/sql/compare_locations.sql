WITH placed AS (
    SELECT max(location_id) AS id, name FROM locations
    WHERE name IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY name
), hours AS (
    SELECT id, name, hour_start, avg(temperature) AS temp
    FROM {{_located}} JOIN placed ON name = location_name
    WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
)
SELECT a.name AS location_a, b.name AS location_b, count(*) AS shared_hours,
    avg(a.temp) AS avg_temp_a, avg(b.temp) AS avg_temp_b, avg(abs(a.temp - b.temp)) AS avg_abs_diff,
    CASE WHEN least(stddev_pop(a.temp), stddev_pop(b.temp)) > 1e-9 THEN corr(a.temp, b.temp) END AS correlation
FROM {{_distances}}
JOIN hours AS a ON a.id = location_id
JOIN hours AS b ON b.id = other_id AND b.hour_start = a.hour_start
WHERE distance_km <= 25 AND a.name < b.name
GROUP BY a.name, b.name
HAVING shared_hours >= 24
