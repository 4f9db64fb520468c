SELECT * FROM {{conform_by_name}}
WHERE contains(file_path, '/year=2024/month=01/day=16/')
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY processed_at DESC NULLS LAST, file_path DESC, row_no DESC
) = 1
