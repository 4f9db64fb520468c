-- Every staged record, with what one clean transfer does to it.
SELECT job_id, is_exported, NOT is_exported AND seq IN (SELECT seq FROM {{purge_exported}}) AS stays
FROM (
    SELECT *, seq IN (SELECT seq FROM {{select_pending}} WHERE coalesce(json_valid(raw_response), true)) AS is_exported
    FROM staged_records
)
