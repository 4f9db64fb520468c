-- Each location's mean plausible temperature per date.
SELECT location_name, weather_date, avg(temperature) AS mean
FROM {{_located}} WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
