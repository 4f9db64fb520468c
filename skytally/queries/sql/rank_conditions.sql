SELECT *,
    row_number() OVER (PARTITION BY weather_date ORDER BY frequency DESC, weather_main NULLS LAST)
        AS sort_position
FROM {{condition_frequency}}
