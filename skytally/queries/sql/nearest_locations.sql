SELECT location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km, 6), other_id)::INTEGER
        AS neighbour_rank,
    other_id AS neighbour_id, distance_km
FROM {{_distances}} WHERE distance_km <= 100
QUALIFY neighbour_rank <= 3
