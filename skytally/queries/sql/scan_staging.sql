SELECT seq, doc_id, job_id, processed_at, weather_main, wind_speed, raw_response
FROM staged_records
WHERE weather_main IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm') OR wind_speed >= 10
