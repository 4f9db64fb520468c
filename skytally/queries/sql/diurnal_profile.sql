SELECT location_name, hour(api_timestamp + to_seconds(timezone))::INTEGER AS local_hour, count(*) AS readings,
    avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind
FROM {{_located}} WHERE timezone IS NOT NULL
GROUP BY ALL
