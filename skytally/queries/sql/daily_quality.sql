SELECT weather_date, count(load_seq) AS total_records,
    count(DISTINCT location_name) AS location_count, avg(temperature) AS global_avg_temp,
    count(DISTINCT [location_name]) FILTER (load_seq IS NOT NULL) AS location_groups,
    count(DISTINCT [weather_main]) FILTER (load_seq IS NOT NULL) AS condition_groups,
    count(DISTINCT [location_name, weather_main]) FILTER (load_seq IS NOT NULL) AS summary_rows
FROM {{dim_date}} LEFT JOIN observations ON api_timestamp::DATE = weather_date
GROUP BY weather_date
