SELECT seq, job_id, dt, humidity FROM staged_records
WHERE (dt < 1705449600 OR humidity > 100) IS NOT TRUE
