WITH marked AS (
    SELECT *,
        count(*) FILTER (gauge_value < 80) OVER (PARTITION BY site, metric ORDER BY ts DESC) AS later_lows
    FROM (SELECT DISTINCT * FROM gauge_samples WHERE metric <> 'fact_row_count')
)
SELECT site, metric, min(ts) AS started_at, max(ts) AS last_at, count(*) AS samples,
    max(gauge_value) AS peak_value, later_lows = 0 AS is_open
FROM marked WHERE gauge_value >= 80
GROUP BY site, metric, later_lows
