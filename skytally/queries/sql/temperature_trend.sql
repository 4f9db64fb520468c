SELECT location_name, count(*) AS day_count, min(weather_date) AS first_date, max(weather_date) AS last_date,
    CASE WHEN day_count > 1 THEN regr_slope(mean, day) END AS slope_per_day,
    CASE WHEN day_count > 1 THEN regr_intercept(mean, day) END AS fitted_last
FROM (SELECT *, weather_date - max(weather_date) OVER (PARTITION BY location_name) AS day FROM {{_daily_means}})
GROUP BY location_name
