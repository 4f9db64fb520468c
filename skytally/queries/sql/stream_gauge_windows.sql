SELECT site, metric, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
    count(*) AS samples, count(*) - count(gauge_value) AS null_samples,
    min(gauge_value) AS min_value, max(gauge_value) AS max_value, avg(gauge_value) AS avg_value,
    arg_max(gauge_value, ts) FILTER (gauge_value IS NOT NULL) AS latest_value
FROM (SELECT DISTINCT * FROM gauge_samples)
GROUP BY ALL
