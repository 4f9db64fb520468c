WITH incoming AS (
    SELECT * FROM {{flatten_response}}
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY processed_at DESC, response_id DESC) = 1
)
SELECT job_id,
    CASE WHEN job_id IN (SELECT job_id FROM staged_records) THEN 'updated' ELSE 'inserted' END AS upsert_action,
    response_id AS source_id, location_name, dt, weather_main, temperature, humidity
FROM incoming
UNION ALL
SELECT job_id, 'kept', seq, location_name, dt, weather_main, temperature, humidity
FROM staged_records ANTI JOIN incoming USING (job_id)
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) = 1
