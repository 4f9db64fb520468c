SELECT * EXCLUDE (raw_response) FROM observations WHERE api_timestamp::DATE = DATE '2024-01-15'
