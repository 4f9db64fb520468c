WITH seen AS (
    SELECT location_name, min(api_timestamp) AS first_seen, max(api_timestamp) AS last_seen
    FROM observations GROUP BY ALL
), latest AS (
    SELECT location_name, latitude, longitude, city_name, country FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND city_name IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY api_timestamp DESC NULLS LAST, load_seq DESC
    ) = 1
), listed AS (SELECT DISTINCT name AS location_name, true AS on_list FROM locations)
SELECT row_number() OVER (ORDER BY location_name) AS location_key, location_name,
    latitude, longitude, city_name, country, first_seen, last_seen, on_list IS TRUE AS is_listed
FROM seen FULL JOIN listed USING (location_name) LEFT JOIN latest USING (location_name)
WHERE location_name IS NOT NULL
