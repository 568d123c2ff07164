WITH placeless AS (SELECT id_obs, x, y FROM sightings JOIN point_texts ON wkt = geometrie WHERE NOT place_known),
nearest AS (
    SELECT DISTINCT ON (id_obs) id_obs, id AS place_id, nom AS place_name,
        sqrt((s.x - p.x) ** 2 + (s.y - p.y) ** 2) AS distance_m
    FROM placeless s, (FROM src_places JOIN point_texts ON wkt = geometrie) p
    WHERE distance_m <= 2000
    ORDER BY distance_m, place_id
)
SELECT id_obs, place_id, place_name, distance_m FROM placeless LEFT JOIN nearest USING (id_obs)
