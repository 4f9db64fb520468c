-- The accepted rows of the file versions that were not loaded before.
SELECT * FROM {{_judged_rows}}
ANTI JOIN load_history USING (file_path, file_size, modified_at)
WHERE is_accepted
