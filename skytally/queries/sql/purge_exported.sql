SELECT seq, doc_id, job_id, temperature FROM staged_records AS record
WHERE NOT EXISTS (
    FROM job_ledger WHERE job_state = 'to_delete' AND job_id = record.job_id AND staged_seq = record.seq
)
