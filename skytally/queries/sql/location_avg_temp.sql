SELECT api_timestamp::DATE AS weather_date, location_name, avg(temperature) AS avg_temp
FROM observations WHERE api_timestamp IS NOT NULL GROUP BY ALL
