WITH RECURSIVE squares AS (
    SELECT cd_ref, [floor(x / 2000), floor(y / 2000)]::BIGINT[] AS square, count(*) AS n
    FROM point_observations WHERE statut_observation = 'Pr' AND cd_ref IS NOT NULL
    GROUP BY ALL
),
touching AS (
    SELECT cd_ref, a.square, b.square AS other FROM squares a JOIN squares b USING (cd_ref)
    WHERE abs(a.square[1] - b.square[1]) <= 1 AND abs(a.square[2] - b.square[2]) <= 1
),
-- An anchor precedes all its neighbours, so walks start only from such squares.
reach(cd_ref, origin, square) AS (
    SELECT cd_ref, square, square FROM touching GROUP BY cd_ref, square HAVING min(other) = square
    UNION SELECT cd_ref, origin, other FROM reach JOIN touching USING (cd_ref, square)
)
SELECT cd_ref, anchor[1] AS anchor_x, anchor[2] AS anchor_y, count(*) AS n_squares, sum(n)::BIGINT AS n_observations
FROM (SELECT cd_ref, square, min(origin) AS anchor FROM reach GROUP BY ALL) JOIN squares USING (cd_ref, square)
GROUP BY ALL
