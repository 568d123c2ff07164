SELECT cle_obs, jdd_id, identifiant_origine, cd_ref, nom_cite, statut_observation, date_debut, sensi_niveau,
    validite_niveau, geom
FROM (FROM kept_observations UNION ALL BY NAME SELECT * EXCLUDE (cd_nom), 'main' AS jdd_id, geometrie AS geom
    FROM loaded)
