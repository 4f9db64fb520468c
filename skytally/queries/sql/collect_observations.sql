SELECT flat.* EXCLUDE (response_id, worker_id, raw_response)
    REPLACE (job.location_name AS location_name, job.lat AS latitude, job.lon AS longitude),
    flat.worker_id
FROM {{flatten_response}} AS flat
JOIN {{generate_jobs}} AS job ON job.job_id = flat.job_id
WHERE response_id IN (SELECT response_id FROM {{fetch_observations}} WHERE succeeded)
QUALIFY row_number() OVER (PARTITION BY flat.job_id ORDER BY processed_at DESC, response_id DESC) = 1
