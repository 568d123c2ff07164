WITH stored AS (SELECT DISTINCT ON (identifiant_origine) * FROM main_observations ORDER BY cle_obs)
SELECT identifiant_origine,
    coalesce(o.cle_obs, (SELECT coalesce(max(cle_obs), 0) FROM observations)
        + row_number() OVER (PARTITION BY o.cle_obs ORDER BY id_obs)) AS cle_obs,
    o.cle_obs AS kept_key,
    CASE WHEN kept_key IS NULL THEN 'inserted'
        WHEN (s.nom_cite, s.date_debut, s.date_fin, remarque_obs, geometrie)
            IS DISTINCT FROM (o.nom_cite, o.date_debut, o.date_fin, o.commentaire, o.geom) THEN 'updated'
        ELSE 'unchanged' END AS action,
    s.nom_cite, s.date_debut, s.date_fin, remarque_obs AS commentaire, geometrie AS geom,
    if(action = 'unchanged', o.dee_date_derniere_modification, (FROM run)) AS dee_date_derniere_modification
FROM sightings s LEFT JOIN stored o USING (identifiant_origine)
WHERE NOT faulty
