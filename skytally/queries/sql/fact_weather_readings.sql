SELECT job_id, location_key, location_name, place.country, date_key, season, weather_id, category,
    api_timestamp, temperature, humidity, pressure
FROM observations
LEFT JOIN {{dim_location}} AS place USING (location_name)
LEFT JOIN {{dim_date}} ON weather_date = api_timestamp::DATE
LEFT JOIN {{dim_weather_condition}} USING (weather_id)
WHERE load_seq IN (SELECT load_seq FROM {{dedupe_observations}})
