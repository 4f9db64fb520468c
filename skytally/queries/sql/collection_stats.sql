SELECT run_id, worker_id, count(*) AS jobs, count(*) FILTER (succeeded) AS processed,
    count(*) FILTER (NOT succeeded) AS failed, coalesce(sum(attempts), 0)::BIGINT AS requests
FROM {{fetch_observations}}
GROUP BY ROLLUP (run_id, worker_id)
