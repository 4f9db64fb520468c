WITH made AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY response_id)::INTEGER AS attempts
    FROM {{_responses}}
    QUALIFY attempts <= 3 AND NOT coalesce(bool_or(is_good) OVER (
        PARTITION BY run_id, job_id ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false)
)
SELECT run_id, job_id, is_good AS succeeded, attempts, response_id, worker_id, http_status,
    CASE WHEN is_good THEN body END AS body,
    CASE
        WHEN is_good THEN NULL
        WHEN http_status IS NULL THEN 'no answer: timeout'
        WHEN http_status >= 400 THEN 'status ' || http_status
        ELSE 'body is no JSON object'
    END AS error_text
FROM made
QUALIFY attempts = max(attempts) OVER (PARTITION BY run_id, job_id)
