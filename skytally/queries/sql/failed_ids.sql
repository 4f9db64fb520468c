SELECT job_id, CASE outcome WHEN 'missing' THEN 'record missing' ELSE 'conversion failed' END AS reason
FROM {{export_outcomes}} WHERE outcome <> 'successful'
