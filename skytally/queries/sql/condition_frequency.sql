SELECT api_timestamp::DATE AS weather_date, weather_main, count(*) AS frequency
FROM observations WHERE api_timestamp IS NOT NULL GROUP BY ALL
