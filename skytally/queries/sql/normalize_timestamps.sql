WITH records AS (
    SELECT *, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?' AS form FROM staged_records
)
SELECT seq, job_id,
    CASE WHEN regexp_full_match(processed_at, form)
        THEN strftime(try(processed_at::TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') END AS processed_at,
    CASE WHEN regexp_full_match(api_timestamp, form)
        THEN strftime(try(api_timestamp::TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') END AS api_timestamp,
    CASE WHEN regexp_full_match(sunrise, form)
        THEN strftime(try(sunrise::TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') END AS sunrise,
    CASE WHEN regexp_full_match(sunset, form)
        THEN strftime(try(sunset::TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') END AS sunset
FROM records
