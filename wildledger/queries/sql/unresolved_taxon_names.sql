SELECT name_key, n_sightings, count(DISTINCT cd_ref) AS n_candidates,
    if(n_candidates = 1, max(cd_ref), NULL) AS suggested_cd_ref
FROM (SELECT nullif(lower(trim(nom_complet, ' ')), '') AS name_key, count(*) AS n_sightings FROM sightings
    WHERE cd_ref IS NULL GROUP BY ALL)
LEFT JOIN taxa ON lower(trim(lb_nom, ' ')) = name_key
GROUP BY name_key, n_sightings
