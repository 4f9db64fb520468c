WITH dated AS (
    SELECT job_id, is_accepted,
        try_strptime(regexp_extract(file_path, '/year=\d{4}/month=\d\d/day=\d\d/'), '/year=%Y/month=%m/day=%d/')::DATE
            AS export_date
    FROM {{_judged_rows}}
), first_seen AS (
    SELECT job_id, min(export_date) AS since
    FROM (
        SELECT job_id, export_date FROM dated WHERE is_accepted
        UNION ALL
        SELECT job_id, DATE '-infinity' FROM observations
    )
    GROUP BY job_id
), counts AS (
    SELECT export_date, count(DISTINCT job_id) FILTER (is_accepted) AS staged_keys,
        (SELECT count(*) FROM first_seen WHERE since = export_date) AS new_keys,
        (SELECT count(*) FROM first_seen WHERE since <= export_date) AS total_keys
    FROM dated WHERE export_date IS NOT NULL GROUP BY export_date
)
SELECT export_date, CASE WHEN staged_keys = 0 THEN 'skipped' ELSE 'success' END AS merge_status,
    staged_keys, new_keys, staged_keys - new_keys AS updated_keys, total_keys
FROM counts
