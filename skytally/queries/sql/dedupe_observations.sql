SELECT job_id, load_seq, location_name, processed_at, api_timestamp, weather_main, temperature,
    count(*) OVER (PARTITION BY job_id) AS copies
FROM observations
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY processed_at DESC NULLS LAST, load_seq DESC) = 1
