SELECT site, received_at::DATE AS request_date, count(*) AS requests,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT is_good) AS bad_bodies,
    count(*) / 1000 AS quota_share
FROM {{_responses}}
GROUP BY ALL
