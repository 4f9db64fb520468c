-- Every fact row with the date of the first export run after its fetch. A day's last run starts at 21:15.
SELECT *, coalesce(processed_at::DATE + (processed_at::TIME >= TIME '21:15')::INTEGER, DATE '2024-01-17')
    AS export_date
FROM observations
