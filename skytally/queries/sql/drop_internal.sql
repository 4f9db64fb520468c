SELECT * EXCLUDE (doc_id, worker_id) FROM staged_records
