WITH readings AS (FROM {{_located}} WHERE temperature IS NOT NULL),
days AS (
    SELECT location_name, weather_date, avg(temperature) AS avg_temp, max(temperature) AS max_temp
    FROM readings GROUP BY ALL
), past AS (
    SELECT days.*, days.weather_date - readings.weather_date AS age, temperature
    FROM days JOIN readings USING (location_name)
)
SELECT location_name, weather_date, avg_temp, max_temp,
    avg(temperature) FILTER (age BETWEEN 0 AND 6) AS avg_temp_7d,
    count(DISTINCT age) FILTER (age BETWEEN 0 AND 6) AS days_7d,
    avg(temperature) FILTER (age = 1) AS prev_day_avg,
    coalesce(max_temp > max(temperature) FILTER (age > 0), false) AS is_record_high
FROM past GROUP BY location_name, weather_date, avg_temp, max_temp
