SELECT location_name, window_start, max(wind_gust) AS max_gust,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temp,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temp,
    coalesce(max_gust >= 25, false) AS is_storm,
    coalesce(round(max_temp - min_temp, 6) >= 10, false) AS is_swing
FROM (SELECT *, hour_start - to_hours(unnest([0, 1, 2])) AS window_start FROM {{_located}})
GROUP BY location_name, window_start
HAVING is_storm OR is_swing
