WITH RECURSIVE records AS (
    SELECT [is_source, id_personne] AS node, nullif(upper(trim(COLUMNS(['nom', 'prenom', 'mail']), ' ')), '')
    FROM (SELECT 0 AS is_source, id_personne, nom, prenom, mail FROM people
        UNION ALL SELECT 1, id_personne, nom, prenom, email FROM src_people)
),
links AS (
    SELECT a.node, b.node AS other FROM records a JOIN records b USING (nom, prenom)
    UNION SELECT a.node, b.node FROM records a JOIN records b USING (mail)
),
reach(origin, node) AS (SELECT node, node FROM records UNION SELECT origin, other FROM reach JOIN links USING (node))
SELECT if(origin[1] = 1, 'source', 'target') AS side, origin[2] AS id_personne,
    if(min(node)[1] = 1, 'source', 'target') AS cluster_side, min(node)[2] AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY origin
