SELECT seq, doc_id, job_id, CASE WHEN job_id IS NULL THEN 'set_aside' ELSE 'taken' END AS fate
FROM staged_records
