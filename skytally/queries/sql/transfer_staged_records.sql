SELECT record.* EXCLUDE (seq, doc_id, worker_id, raw_response) REPLACE (
        times.processed_at AS processed_at, times.api_timestamp AS api_timestamp,
        times.sunrise AS sunrise, times.sunset AS sunset
    ),
    2024 AS year, 1 AS month, 17 AS day
FROM {{select_pending}} AS record
JOIN {{normalize_timestamps}} AS times ON times.seq = record.seq
WHERE raw_response IS NULL OR json_valid(raw_response)
