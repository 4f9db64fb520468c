SELECT job_id, response_id, location_name, processed_at, api_timestamp, weather_main, temperature, humidity
FROM {{flatten_response}}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY processed_at DESC, response_id DESC) = 1
