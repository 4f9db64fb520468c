WITH wordings AS (
    SELECT weather_id, weather_main, weather_description FROM observations
    WHERE weather_main IS NOT NULL AND weather_description IS NOT NULL
    GROUP BY weather_id, weather_main, weather_description
    QUALIFY row_number() OVER (
        PARTITION BY weather_id ORDER BY count(*) DESC, weather_main, weather_description
    ) = 1
)
SELECT weather_id, weather_main, weather_description,
    CASE
        WHEN weather_main IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm') THEN 'precipitation'
        WHEN weather_main IN ('Mist', 'Fog') THEN 'obscured'
        WHEN weather_main IN ('Clear', 'Clouds') THEN 'dry'
        ELSE 'other'
    END AS category,
    readings
FROM (SELECT weather_id, count(*) AS readings FROM observations WHERE weather_id IS NOT NULL GROUP BY ALL)
LEFT JOIN wordings USING (weather_id)
