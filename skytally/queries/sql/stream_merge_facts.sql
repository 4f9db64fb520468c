WITH winners AS (
    SELECT * FROM {{conform_by_name}}
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY processed_at DESC NULLS LAST, file_path DESC, row_no DESC
    ) = 1
)
SELECT load_seq, file_path, row_no, job_id, processed_at, api_timestamp, weather_main, temperature, humidity
FROM (FROM observations ANTI JOIN winners USING (job_id) UNION ALL BY NAME FROM winners)
