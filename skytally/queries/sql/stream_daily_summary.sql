SELECT * FROM {{backfill_daily_summary}}
