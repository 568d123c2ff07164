WITH ordinates AS (
    SELECT id_obs, geometrie, regexp_extract_all(geometrie, '(-?[0-9.]+) ', 1)::DOUBLE[] AS xs,
        regexp_extract_all(geometrie, ' (-?[0-9.]+)', 1)::DOUBLE[] AS ys
    FROM sightings
)
SELECT id_obs, regexp_extract(geometrie, '^[A-Z]+') AS kind, len(xs)::INT AS n_vertices,
    list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
FROM ordinates
