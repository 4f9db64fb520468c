WITH kept AS (
    SELECT *, CASE WHEN json_valid(raw_response) THEN raw_response END AS body,
        ['BIGINT', 'UBIGINT'] AS integers, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
        list_count([temperature, humidity, wind_gust, visibility, sys_id]) AS filled_before
    FROM observations
), repaired AS (
    SELECT load_seq, filled_before,
        coalesce(temperature, CASE WHEN json_type(body, '$.main.temp') IN numbers
            THEN (body ->> '$.main.temp')::DOUBLE END) AS temperature,
        coalesce(humidity, CASE WHEN json_type(body, '$.main.humidity') IN integers
            THEN (body ->> '$.main.humidity')::BIGINT END) AS humidity,
        coalesce(wind_gust, CASE WHEN json_type(body, '$.wind.gust') IN numbers
            THEN (body ->> '$.wind.gust')::DOUBLE END) AS wind_gust,
        coalesce(visibility, CASE WHEN json_type(body, '$.visibility') IN integers
            THEN (body ->> '$.visibility')::BIGINT END) AS visibility,
        coalesce(sys_id, CASE WHEN json_type(body, '$.sys.id') IN integers
            THEN (body ->> '$.sys.id')::BIGINT END) AS sys_id
    FROM kept
)
SELECT * EXCLUDE (filled_before),
    (list_count([temperature, humidity, wind_gust, visibility, sys_id]) - filled_before)::INTEGER
        AS repaired_fields
FROM repaired
