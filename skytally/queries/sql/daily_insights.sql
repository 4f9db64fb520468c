SELECT extreme AS section, location_name AS label, avg_temp,
    NULL::BIGINT AS readings, NULL::BIGINT AS location_count
FROM {{temperature_extremes}} WHERE weather_date = DATE '2024-01-15'
UNION ALL
SELECT 'condition', weather_main, NULL, count(*), NULL FROM {{filter_day}} GROUP BY weather_main
UNION ALL
SELECT 'quality', NULL, avg(temperature), count(*), count(DISTINCT location_name) FROM {{filter_day}}
