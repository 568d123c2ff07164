WITH matches AS (
    SELECT a.cle_obs, b.cle_obs AS other, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
    FROM point_observations a JOIN point_observations b USING (cd_ref, date_debut)
    WHERE a.jdd_id <> b.jdd_id AND distance <= 100
)
SELECT cle_obs, count(*) AS n_matches, first(other ORDER BY distance, other) AS nearest_cle_obs,
    min(distance) AS distance_m
FROM matches
GROUP BY ALL
