WITH hours AS (
    SELECT location_name, hour_start, avg(temperature) AS temperature, count(*) AS readings
    FROM {{_located}} WHERE temperature IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, lead(temperature) OVER in_order AS next_temperature,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS span
    FROM hours
    WINDOW in_order AS (PARTITION BY location_name ORDER BY hour_start)
    QUALIFY span BETWEEN 2 AND 4
)
SELECT *, false AS is_filled FROM hours
UNION ALL
SELECT location_name, hour_start + to_hours(step),
    (temperature * (span - step) + next_temperature * step) / span, 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
