-- The great-circle distance of every two listed locations with valid coordinates.
WITH placed AS (SELECT * FROM locations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT a.location_id, b.location_id AS other_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_km
FROM placed AS a JOIN placed AS b ON a.location_id <> b.location_id
