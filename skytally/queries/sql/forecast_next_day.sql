WITH RECURSIVE series AS (
    SELECT location_name, list(mean ORDER BY weather_date) AS means, max(weather_date) + 1 AS forecast_date
    FROM {{_daily_means}} GROUP BY location_name HAVING count(*) >= 3
), steps AS (
    SELECT *, unnest(range(1, 10)) / 10 AS alpha, 1::BIGINT AS day_count, means[1] AS level, 0::DOUBLE AS sse
    FROM series
    UNION ALL
    SELECT location_name, means, forecast_date, alpha, day_count + 1,
        level + alpha * (means[day_count + 1] - level), sse + pow(means[day_count + 1] - level, 2)
    FROM steps WHERE day_count < len(means)
)
SELECT location_name, day_count, alpha, sqrt(sse / (day_count - 1)) AS rmse, level AS forecast_temp,
    forecast_date
FROM steps WHERE day_count = len(means)
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY round(sse, 6), alpha) = 1
