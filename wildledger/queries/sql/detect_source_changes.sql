WITH stored AS (
    SELECT DISTINCT ON (identifiant_origine) * FROM main_observations
        WHERE identifiant_origine IS NOT NULL ORDER BY cle_obs
),
compared AS (
    SELECT identifiant_origine, cle_obs, id_obs, concat_ws(',',
        if(s.remarque_obs IS DISTINCT FROM o.commentaire, 'commentaire', NULL),
        if(s.date_debut IS DISTINCT FROM o.date_debut, 'date_debut', NULL),
        if(s.date_fin IS DISTINCT FROM o.date_fin, 'date_fin', NULL),
        if(s.geometrie IS DISTINCT FROM o.geom, 'geom', NULL),
        if(s.nom_cite IS DISTINCT FROM o.nom_cite, 'nom_cite', NULL)) AS differing
    FROM sightings s FULL JOIN stored o USING (identifiant_origine)
)
SELECT identifiant_origine, cle_obs,
    CASE WHEN cle_obs IS NULL THEN 'new' WHEN id_obs IS NULL THEN 'gone' WHEN differing = '' THEN 'unchanged'
        ELSE 'changed' END AS outcome,
    if(outcome = 'changed', differing, NULL) AS changed_columns
FROM compared
