SELECT job_id FROM {{export_outcomes}} WHERE outcome = 'missing'
