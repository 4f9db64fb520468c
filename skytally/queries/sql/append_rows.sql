SELECT seq, NULL::BIGINT AS response_id, job_id, worker_id, dt, temperature FROM staged_records
UNION ALL
SELECT NULL, response_id, job_id, worker_id, dt, temperature FROM {{flatten_response}}
