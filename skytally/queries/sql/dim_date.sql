WITH dates AS (
    SELECT unnest(generate_series(min(api_timestamp)::DATE, max(api_timestamp)::DATE, INTERVAL 1 DAY))::DATE
        AS weather_date
    FROM observations
)
SELECT weather_date, strftime(weather_date, '%Y%m%d')::INTEGER AS date_key,
    year(weather_date)::INTEGER AS year_no, month(weather_date)::INTEGER AS month_no,
    isoyear(weather_date)::INTEGER AS iso_year, week(weather_date)::INTEGER AS iso_week,
    isodow(weather_date)::INTEGER AS weekday_no,
    CASE WHEN month_no IN (12, 1, 2) THEN 'winter' WHEN month_no <= 5 THEN 'spring'
        WHEN month_no <= 8 THEN 'summer' ELSE 'autumn' END AS season
FROM dates
