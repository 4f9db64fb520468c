WITH tested AS (
    SELECT api_timestamp::DATE AS weather_date,
        location_name IS NULL AS missing_location,
        temperature IS NULL AS missing_temperature,
        temperature NOT BETWEEN -90 AND 60 AS temperature_range,
        humidity NOT BETWEEN 0 AND 100 AS humidity_range,
        pressure NOT BETWEEN 850 AND 1100 AS pressure_range,
        wind_speed < 0 AS negative_wind,
        temp_min > temp_max AS min_above_max,
        row_number() OVER (PARTITION BY job_id ORDER BY load_seq) > 1 AS repeated_key
    FROM observations
)
SELECT weather_date, rule_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows
FROM tested UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE (weather_date))))
GROUP BY ALL
