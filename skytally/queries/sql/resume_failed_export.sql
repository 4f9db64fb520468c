WITH states AS (FROM {{_current_entries}}),
outcomes AS (FROM {{export_outcomes}}),
exported AS (SELECT seq FROM {{select_pending}} WHERE raw_response IS NULL OR json_valid(raw_response))
SELECT unnest(['before', 'after_failure']) AS phase,
    (SELECT count(*) FROM states WHERE job_state = 'to_export') AS pending_jobs,
    (SELECT count(*) FROM states WHERE job_state = 'export_failed') AS failed_jobs,
    (SELECT count(*) FROM states WHERE job_state = 'done') AS done_jobs,
    (SELECT count(*) FROM staged_records) AS staged_rows,
    0::BIGINT AS exported_rows
UNION ALL
SELECT 'after_retry', 0,
    (SELECT count(*) FROM states WHERE job_state = 'export_failed')
        + (SELECT count(*) FROM outcomes WHERE outcome <> 'successful'),
    (SELECT count(*) FROM states WHERE job_state IN ('done', 'to_delete'))
        + (SELECT count(*) FROM outcomes WHERE outcome = 'successful'),
    (SELECT count(*) FROM {{purge_exported}} ANTI JOIN exported USING (seq)),
    (SELECT count(*) FROM exported)
