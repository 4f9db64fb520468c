SELECT *,
    row_number() OVER (
        PARTITION BY weather_date ORDER BY round(avg_temp, 9) DESC NULLS LAST, location_name NULLS LAST
    ) AS sort_position
FROM {{location_avg_temp}}
