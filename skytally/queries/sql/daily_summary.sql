SELECT * FROM {{order_summary}} WHERE weather_date = DATE '2024-01-15'
