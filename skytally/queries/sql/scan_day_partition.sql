SELECT job_id, strftime(processed_at, '%Y-%m-%d %H:%M:%S.%g') AS processed_at, temperature,
    2024 AS year, 1 AS month, 16 AS day
FROM {{_export_dates}} WHERE export_date = DATE '2024-01-16'
