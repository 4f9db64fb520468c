WITH good AS (
    SELECT *, ['BIGINT', 'UBIGINT'] AS integers, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM {{_responses}} WHERE is_good
)
SELECT response_id, worker_id, job_id, location_name,
    lat AS latitude, lon AS longitude, received_at AS processed_at,
    CASE WHEN json_type(body, '$.coord.lon') IN numbers THEN (body ->> '$.coord.lon')::DOUBLE END
        AS coord_lon,
    CASE WHEN json_type(body, '$.coord.lat') IN numbers THEN (body ->> '$.coord.lat')::DOUBLE END
        AS coord_lat,
    CASE WHEN json_type(body, '$.weather[0].id') IN integers THEN try((body ->> '$.weather[0].id')::BIGINT) END
        AS weather_id,
    CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN body ->> '$.weather[0].main' END
        AS weather_main,
    CASE WHEN json_type(body, '$.weather[0].description') = 'VARCHAR' THEN body ->> '$.weather[0].description' END
        AS weather_description,
    CASE WHEN json_type(body, '$.weather[0].icon') = 'VARCHAR' THEN body ->> '$.weather[0].icon' END
        AS weather_icon,
    CASE WHEN json_type(body, '$.main.temp') IN numbers THEN (body ->> '$.main.temp')::DOUBLE END
        AS temperature,
    CASE WHEN json_type(body, '$.main.feels_like') IN numbers THEN (body ->> '$.main.feels_like')::DOUBLE END
        AS feels_like,
    CASE WHEN json_type(body, '$.main.temp_min') IN numbers THEN (body ->> '$.main.temp_min')::DOUBLE END
        AS temp_min,
    CASE WHEN json_type(body, '$.main.temp_max') IN numbers THEN (body ->> '$.main.temp_max')::DOUBLE END
        AS temp_max,
    CASE WHEN json_type(body, '$.main.pressure') IN integers THEN try((body ->> '$.main.pressure')::BIGINT) END
        AS pressure,
    CASE WHEN json_type(body, '$.main.humidity') IN integers THEN try((body ->> '$.main.humidity')::BIGINT) END
        AS humidity,
    CASE WHEN json_type(body, '$.main.sea_level') IN integers THEN try((body ->> '$.main.sea_level')::BIGINT) END
        AS sea_level,
    CASE WHEN json_type(body, '$.main.grnd_level') IN integers THEN try((body ->> '$.main.grnd_level')::BIGINT) END
        AS grnd_level,
    CASE WHEN json_type(body, '$.wind.speed') IN numbers THEN (body ->> '$.wind.speed')::DOUBLE END
        AS wind_speed,
    CASE WHEN json_type(body, '$.wind.deg') IN integers THEN try((body ->> '$.wind.deg')::BIGINT) END
        AS wind_deg,
    CASE WHEN json_type(body, '$.wind.gust') IN numbers THEN (body ->> '$.wind.gust')::DOUBLE END
        AS wind_gust,
    CASE WHEN json_type(body, '$.visibility') IN integers THEN try((body ->> '$.visibility')::BIGINT) END
        AS visibility,
    CASE WHEN json_type(body, '$.clouds.all') IN integers THEN try((body ->> '$.clouds.all')::BIGINT) END
        AS clouds_all,
    CASE WHEN json_type(body, '$.dt') IN integers THEN try((body ->> '$.dt')::BIGINT) END
        AS dt,
    CASE WHEN json_type(body, '$.dt') IN integers
          AND try((body ->> '$.dt')::DOUBLE) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(nullif((body ->> '$.dt')::BIGINT, 0) * 1000000) END
        AS api_timestamp,
    CASE WHEN json_type(body, '$.timezone') IN integers THEN try((body ->> '$.timezone')::BIGINT) END
        AS timezone,
    CASE WHEN json_type(body, '$.id') IN integers THEN try((body ->> '$.id')::BIGINT) END
        AS city_id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END
        AS city_name,
    CASE WHEN json_type(body, '$.sys.country') = 'VARCHAR' THEN body ->> '$.sys.country' END
        AS country,
    CASE WHEN json_type(body, '$.sys.sunrise') IN integers
          AND try((body ->> '$.sys.sunrise')::DOUBLE) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(nullif((body ->> '$.sys.sunrise')::BIGINT, 0) * 1000000) END
        AS sunrise,
    CASE WHEN json_type(body, '$.sys.sunset') IN integers
          AND try((body ->> '$.sys.sunset')::DOUBLE) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(nullif((body ->> '$.sys.sunset')::BIGINT, 0) * 1000000) END
        AS sunset,
    CASE WHEN json_type(body, '$.sys.type') IN integers THEN try((body ->> '$.sys.type')::BIGINT) END
        AS sys_type,
    CASE WHEN json_type(body, '$.sys.id') IN integers THEN try((body ->> '$.sys.id')::BIGINT) END
        AS sys_id,
    CASE WHEN json_type(body, '$.base') = 'VARCHAR' THEN body ->> '$.base' END
        AS base,
    CASE WHEN json_type(body, '$.cod') IN integers THEN try((body ->> '$.cod')::BIGINT) END
        AS cod,
    body AS raw_response
FROM good
