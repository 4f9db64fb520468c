SELECT job_id, max(seq) AS staged_seq
FROM {{export_outcomes}} JOIN staged_records USING (job_id)
WHERE outcome = 'successful'
GROUP BY job_id
