-- The readings that have a location and a time.
SELECT *, api_timestamp::DATE AS weather_date, date_trunc('hour', api_timestamp) AS hour_start,
    month(api_timestamp)::INTEGER AS month_no
FROM observations WHERE location_name IS NOT NULL AND api_timestamp IS NOT NULL
