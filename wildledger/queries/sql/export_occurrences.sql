WITH RECURSIVE climb(cd_nom, reached, visited) AS (
    SELECT cd_nom, cd_nom, [cd_nom] FROM taxa
    UNION ALL
    SELECT climb.cd_nom, cd_sup, list_append(visited, cd_sup) FROM climb JOIN taxa ON taxa.cd_nom = reached
    WHERE cd_sup IS NOT NULL AND NOT list_contains(visited, cd_sup)
),
nearest AS (
    SELECT DISTINCT ON (climb.cd_nom, rang) climb.cd_nom AS cd_ref, rang, lb_nom
    FROM climb JOIN taxa ON taxa.cd_nom = reached ORDER BY len(visited)
),
lineages AS (
    SELECT cd_ref, min(lb_nom) FILTER (rang = 'GN') AS genus, min(lb_nom) FILTER (rang = 'FM') AS family,
        min(lb_nom) FILTER (rang = 'KD') AS kingdom
    FROM nearest GROUP BY ALL
),
communes AS (
    SELECT wkt, min(code) AS commune_code FROM covered_points JOIN zones USING (zone_id)
    WHERE zone_type = 'commune' GROUP BY ALL
),
credit_lines AS (
    SELECT cle_obs,
        string_agg(if(NOT anonymiser AND identite <> '', identite, 'ANONYME'), ', ' ORDER BY id_personne) AS credits
    FROM observer_links JOIN people USING (id_personne) GROUP BY ALL
),
unshared AS (SELECT identifiant_permanent FROM observations GROUP BY ALL HAVING count(*) = 1)
SELECT identifiant_permanent, datasets.jdd_code AS dataset_name, nom_cite, lb_nom AS taxon_name, genus, family, kingdom,
    statut_observation, date_debut, geom, commune_code, credits
FROM observations o JOIN unshared USING (identifiant_permanent)
LEFT JOIN datasets USING (jdd_id) LEFT JOIN lineages USING (cd_ref) LEFT JOIN credit_lines USING (cle_obs)
LEFT JOIN taxa ON taxa.cd_nom = o.cd_ref LEFT JOIN communes ON wkt = geom
WHERE sensi_niveau = '0'
