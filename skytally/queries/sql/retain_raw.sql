WITH kept AS (
    SELECT load_seq, job_id, CASE WHEN json_valid(raw_response) THEN raw_response END AS body,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM observations
)
SELECT load_seq, job_id,
    CASE WHEN json_type(body, '/rain/1h') IN numbers THEN (body ->> '/rain/1h')::DOUBLE END AS rain_1h,
    CASE WHEN json_type(body, '/snow/1h') IN numbers THEN (body ->> '/snow/1h')::DOUBLE END AS snow_1h,
    coalesce(json_array_length(body, '$.weather'), 0)::INTEGER AS condition_count,
    CASE WHEN json_type(body, '$.weather[1].main') = 'VARCHAR' THEN body ->> '$.weather[1].main' END
        AS second_condition,
    CASE WHEN json_type(body, '$.notices[0].text') = 'VARCHAR' THEN body ->> '$.notices[0].text' END
        AS notice_text
FROM kept WHERE json_type(body) = 'OBJECT'
