WITH readings AS (FROM {{_located}}),
prevailing AS (
    SELECT location_name, month_no, weather_main AS top_condition FROM readings WHERE weather_main IS NOT NULL
    GROUP BY location_name, month_no, weather_main
    QUALIFY row_number() OVER (PARTITION BY location_name, month_no ORDER BY count(*) DESC, weather_main) = 1
)
SELECT location_name, month_no,
    ['winter', 'spring', 'summer', 'autumn'][
        (month_no + CASE WHEN max(latitude) < 0 THEN 6 ELSE 0 END) % 12 // 3 + 1
    ] AS season,
    count(*) AS readings, avg(temperature) AS avg_temp, median(temperature) AS median_temp,
    stddev_samp(temperature) AS stddev_temp, top_condition
FROM readings LEFT JOIN prevailing USING (location_name, month_no)
GROUP BY location_name, month_no, top_condition
