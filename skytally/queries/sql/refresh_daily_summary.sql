SELECT location_name, api_timestamp::DATE AS weather_date,
    avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg(humidity) AS avg_humidity, weather_main AS weather_condition, count(*) AS data_points,
    bool_or(bool_or(load_seq IS NULL)) OVER (PARTITION BY api_timestamp::DATE) AS was_refreshed
FROM (FROM observations UNION ALL BY NAME FROM {{_new_rows}})
WHERE api_timestamp IS NOT NULL
GROUP BY location_name, api_timestamp::DATE, weather_main
