-- Every vertex starts a segment; the last of a path, and each member of a multi-point, one of no length.
WITH segments AS (
    SELECT cle_obs, kind, ax, ay, coalesce(lead(ax) OVER path, ax) AS bx, coalesce(lead(ay) OVER path, ay) AS "by"
    FROM (
        SELECT *, split_part(vertex, ' ', 1)::DOUBLE AS ax, split_part(vertex, ' ', 2)::DOUBLE AS ay
        FROM (SELECT cle_obs, geom, split_part(geom, '(', 1) AS kind FROM observations
            WHERE kind IN ('MULTIPOINT', 'LINESTRING', 'POLYGON')),
            unnest(regexp_extract_all(geom, '\(([^()]+)\)', 1)) WITH ORDINALITY p(path_text, path_number),
            unnest(string_split(path_text, ',')) WITH ORDINALITY v(vertex, vertex_number))
    WINDOW path AS (PARTITION BY cle_obs, path_number ORDER BY vertex_number)
)
SELECT cle_obs, zone_id, kind
FROM segments JOIN zone_edges
    ON least(ax, bx) <= greatest(x1, x2) AND least(x1, x2) <= greatest(ax, bx)
    AND least(ay, "by") <= greatest(y1, y2) AND least(y1, y2) <= greatest(ay, "by")
WHERE sign((x2 - x1) * (ay - y1) - (y2 - y1) * (ax - x1)) * sign((x2 - x1) * ("by" - y1) - (y2 - y1) * (bx - x1)) <= 0
    AND sign((bx - ax) * (y1 - ay) - ("by" - ay) * (x1 - ax))
        * sign((bx - ax) * (y2 - ay) - ("by" - ay) * (x2 - ax)) <= 0
UNION
SELECT cle_obs, zone_id, kind
FROM (SELECT DISTINCT cle_obs, kind, ax, ay FROM segments)
JOIN zone_edges ON ax >= least(x1, x2) AND ax < greatest(x1, x2)
WHERE ay < y1 + (y2 - y1) * (ax - x1) / (x2 - x1)
GROUP BY cle_obs, zone_id, member_number, kind, ax, ay HAVING count(*) % 2 = 1
UNION
SELECT cle_obs, zone_id, kind
FROM (SELECT DISTINCT zone_id, x1, y1 FROM zone_edges) JOIN segments ON x1 >= least(ax, bx) AND x1 < greatest(ax, bx)
WHERE kind = 'POLYGON' AND y1 < ay + ("by" - ay) * (x1 - ax) / (bx - ax)
GROUP BY cle_obs, zone_id, kind, x1, y1 HAVING count(*) % 2 = 1
