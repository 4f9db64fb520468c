WITH matches AS (
    SELECT * FROM observations
    WHERE location_name IS NOT NULL AND api_timestamp IS NOT NULL AND city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name, api_timestamp ORDER BY load_seq DESC) = 1
), changes AS (
    SELECT * FROM matches
    WINDOW by_time AS (PARTITION BY location_name ORDER BY api_timestamp)
    QUALIFY city_id IS DISTINCT FROM lag(city_id) OVER by_time
        OR city_name IS DISTINCT FROM lag(city_name) OVER by_time
)
SELECT location_name, row_number() OVER in_order AS version_no, city_id, city_name,
    api_timestamp AS valid_from, lead(api_timestamp) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY location_name ORDER BY api_timestamp)
