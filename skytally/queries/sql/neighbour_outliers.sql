WITH means AS (
    SELECT location_name, floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
        hour_start, avg(temperature) AS avg_temp
    FROM {{_located}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temperature IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(avg_temp) OVER cell AS cell_median, count(*) OVER cell AS location_count
FROM means
WINDOW cell AS (PARTITION BY cell_lat, cell_lon, hour_start)
QUALIFY location_count >= 3 AND round(abs(avg_temp - cell_median), 6) > 8
