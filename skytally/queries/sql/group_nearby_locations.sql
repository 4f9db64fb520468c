WITH RECURSIVE links AS (SELECT location_id AS via, other_id FROM {{_distances}} WHERE distance_km <= 10),
reached AS (
    SELECT location_id, location_id AS via FROM locations
    UNION
    SELECT location_id, other_id FROM reached JOIN links USING (via)
)
SELECT location_id, min(via) AS group_id, count(*) AS group_size FROM reached GROUP BY location_id
