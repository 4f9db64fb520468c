SELECT strftime(export_date, 'year=%Y/month=%m/day=%d') AS folder,
    count(*) AS row_count, count(DISTINCT job_id) AS job_count,
    strftime(min(api_timestamp), '%Y-%m-%d %H:%M:%S.%g') AS first_reading,
    strftime(max(api_timestamp), '%Y-%m-%d %H:%M:%S.%g') AS last_reading
FROM {{_export_dates}}
GROUP BY export_date
