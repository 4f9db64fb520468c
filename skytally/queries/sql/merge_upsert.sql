WITH winners AS (FROM {{load_merge_input}})
SELECT load_seq, NULL AS file_path, NULL::INTEGER AS row_no, * EXCLUDE (load_seq, raw_response)
FROM observations ANTI JOIN winners USING (job_id)
UNION ALL
SELECT NULL, * FROM winners
