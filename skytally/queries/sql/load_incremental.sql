SELECT load_seq, NULL AS file_path, NULL::INTEGER AS row_no, * EXCLUDE (load_seq, raw_response) FROM observations
UNION ALL
SELECT NULL, * EXCLUDE (file_size, modified_at, is_accepted) FROM {{_new_rows}}
