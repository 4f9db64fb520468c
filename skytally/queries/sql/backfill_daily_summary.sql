SELECT location_name, api_timestamp::DATE AS weather_date,
    avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg(humidity) AS avg_humidity, weather_main AS weather_condition, count(*) AS data_points
FROM observations
WHERE api_timestamp IS NOT NULL
GROUP BY ALL
