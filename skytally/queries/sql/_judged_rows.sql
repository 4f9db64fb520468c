-- Every export row with its converted values, and whether a load accepts it.
WITH records AS (
    SELECT file_path, file_size, modified_at, row_no,
        CASE WHEN json_valid(record_json) THEN record_json ELSE '{}' END AS record
    FROM export_rows
), fields AS (
    SELECT file_path, row_no, lower(field.key) AS name, field.type, field.value ->> '$' AS text,
        CASE
            WHEN name IN (
                'job_id', 'location_name', 'weather_main', 'weather_description', 'weather_icon',
                'city_name', 'country', 'base') THEN 'text'
            WHEN name IN (
                'latitude', 'longitude', 'coord_lon', 'coord_lat', 'temperature', 'feels_like',
                'temp_min', 'temp_max', 'wind_speed', 'wind_gust') THEN 'double'
            WHEN name IN (
                'weather_id', 'pressure', 'humidity', 'sea_level', 'grnd_level', 'wind_deg',
                'visibility', 'clouds_all', 'dt', 'timezone', 'city_id', 'sys_type', 'sys_id', 'cod') THEN 'bigint'
            WHEN name IN ('processed_at', 'api_timestamp', 'sunrise', 'sunset') THEN 'time'
            WHEN name = 'raw_response' THEN 'json'
        END AS kind
    FROM records, json_each(record) AS field
), converted AS (
    SELECT *,
        CASE WHEN kind = 'text' AND type = 'VARCHAR' THEN text END AS as_text,
        type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
            AS is_number,
        CASE WHEN kind = 'double' AND is_number THEN text::DOUBLE END AS as_double,
        CASE WHEN kind = 'bigint' AND is_number AND try(text::DOUBLE) % 1 = 0 THEN try(text::BIGINT) END
            AS as_bigint,
        CASE WHEN kind = 'time' AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(text, '%Y-%m-%d %H:%M:%S.%g') END AS as_time,
        type = 'NULL' OR kind = 'json' OR as_text IS NOT NULL OR as_double IS NOT NULL
            OR as_bigint IS NOT NULL OR as_time IS NOT NULL AS fits
    FROM fields WHERE kind IS NOT NULL
)
SELECT file_path, file_size, modified_at, row_no,
    max(as_text) FILTER (name = 'job_id') AS job_id,
    max(as_text) FILTER (name = 'location_name') AS location_name,
    max(as_double) FILTER (name = 'latitude') AS latitude,
    max(as_double) FILTER (name = 'longitude') AS longitude,
    max(as_time) FILTER (name = 'processed_at') AS processed_at,
    max(as_double) FILTER (name = 'coord_lon') AS coord_lon,
    max(as_double) FILTER (name = 'coord_lat') AS coord_lat,
    max(as_bigint) FILTER (name = 'weather_id') AS weather_id,
    max(as_text) FILTER (name = 'weather_main') AS weather_main,
    max(as_text) FILTER (name = 'weather_description') AS weather_description,
    max(as_text) FILTER (name = 'weather_icon') AS weather_icon,
    max(as_double) FILTER (name = 'temperature') AS temperature,
    max(as_double) FILTER (name = 'feels_like') AS feels_like,
    max(as_double) FILTER (name = 'temp_min') AS temp_min,
    max(as_double) FILTER (name = 'temp_max') AS temp_max,
    max(as_bigint) FILTER (name = 'pressure') AS pressure,
    max(as_bigint) FILTER (name = 'humidity') AS humidity,
    max(as_bigint) FILTER (name = 'sea_level') AS sea_level,
    max(as_bigint) FILTER (name = 'grnd_level') AS grnd_level,
    max(as_double) FILTER (name = 'wind_speed') AS wind_speed,
    max(as_bigint) FILTER (name = 'wind_deg') AS wind_deg,
    max(as_double) FILTER (name = 'wind_gust') AS wind_gust,
    max(as_bigint) FILTER (name = 'visibility') AS visibility,
    max(as_bigint) FILTER (name = 'clouds_all') AS clouds_all,
    max(as_bigint) FILTER (name = 'dt') AS dt,
    max(as_time) FILTER (name = 'api_timestamp') AS api_timestamp,
    max(as_bigint) FILTER (name = 'timezone') AS timezone,
    max(as_bigint) FILTER (name = 'city_id') AS city_id,
    max(as_text) FILTER (name = 'city_name') AS city_name,
    max(as_text) FILTER (name = 'country') AS country,
    max(as_time) FILTER (name = 'sunrise') AS sunrise,
    max(as_time) FILTER (name = 'sunset') AS sunset,
    max(as_bigint) FILTER (name = 'sys_type') AS sys_type,
    max(as_bigint) FILTER (name = 'sys_id') AS sys_id,
    max(as_text) FILTER (name = 'base') AS base,
    max(as_bigint) FILTER (name = 'cod') AS cod,
    job_id IS NOT NULL AND bool_and(fits) AND count(name) = count(DISTINCT name) AS is_accepted
FROM records LEFT JOIN converted USING (file_path, row_no)
GROUP BY file_path, file_size, modified_at, row_no
