WITH hours AS (
    SELECT location_name, hour_start, weather_main FROM {{_located}} WHERE weather_main IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name, hour_start ORDER BY api_timestamp DESC, load_seq DESC
    ) = 1
), islands AS (
    SELECT *,
        hour_start - to_hours(row_number() OVER (PARTITION BY location_name, weather_main ORDER BY hour_start))
            AS island
    FROM hours
), spells AS (
    SELECT location_name, min(hour_start) AS first_hour, max(hour_start) AS last_hour, weather_main,
        count(*) AS duration_hours
    FROM islands GROUP BY location_name, weather_main, island
)
SELECT spells.*, hours.weather_main AS next_condition
FROM spells
LEFT JOIN hours ON hours.location_name = spells.location_name AND hour_start = last_hour + INTERVAL 1 HOUR
