WITH RECURSIVE kept AS (
    SELECT location_name, temperature, 0 AS rounds, count(*) OVER (PARTITION BY location_name) AS readings
    FROM observations WHERE location_name IS NOT NULL AND temperature IS NOT NULL
    UNION ALL
    SELECT location_name, temperature, rounds + 1, readings
    FROM (
        SELECT *, abs(temperature - avg(temperature) OVER place) > 3 * stddev_samp(temperature) OVER place + 1e-9
            AS is_outlier
        FROM kept WINDOW place AS (PARTITION BY location_name)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY location_name) AND NOT is_outlier
)
SELECT location_name, count(*) AS kept_readings, readings - count(*) AS dropped_readings, rounds,
    avg(temperature) AS mean_temp, stddev_samp(temperature) AS stddev_temp
FROM kept GROUP BY location_name, readings, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY location_name)
