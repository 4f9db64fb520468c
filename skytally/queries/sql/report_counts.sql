SELECT weather_date, summary_rows, location_groups, condition_groups
FROM {{daily_quality}} WHERE total_records > 0
