WITH communes AS (
    SELECT wkt, list(code) AS codes FROM covered_points JOIN zones USING (zone_id)
    WHERE zone_type = 'commune' AND code IS NOT NULL
    GROUP BY ALL
)
SELECT id_obs, code_insee, if(list_contains(codes, code_insee), code_insee, list_min(codes)) AS found_code,
    CASE WHEN geometrie IS NULL OR geometrie NOT LIKE 'POINT(%' THEN 'no_point' WHEN codes IS NULL THEN 'outside'
        WHEN code_insee IS NULL OR code_insee = '' THEN 'undeclared' WHEN list_contains(codes, code_insee) THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM sightings LEFT JOIN communes ON wkt = geometrie
