SELECT *,
    row_number() OVER (PARTITION BY weather_date ORDER BY location_name NULLS LAST, weather_condition NULLS LAST)
        AS sort_position
FROM {{backfill_daily_summary}}
