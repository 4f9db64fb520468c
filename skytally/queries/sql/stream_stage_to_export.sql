SELECT job_id, location_name,
    strftime(processed_at, '%Y-%m-%d %H:%M:%S.%g') AS processed_at,
    strftime(api_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS api_timestamp,
    weather_main, temperature, humidity, 'done' AS job_state
FROM {{stream_stage_upsert}}
