WITH failed AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY site ORDER BY received_at) AS pause
    FROM {{_responses}} WHERE http_status IS NULL OR http_status >= 400
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (PARTITION BY site ORDER BY received_at) AS burst
    FROM failed
)
SELECT site, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts
FROM numbered GROUP BY site, burst
HAVING failures >= 6
