SELECT cle_obs, statut_observation, cd_ref AS cd_nom, cd_ref, '11.0' AS version_taxref, nom_cite,
    denombrement_min, denombrement_max, objet_denombrement, remarque_obs AS commentaire, date_debut, date_fin,
    heure_obs || '-04:00' AS heure_debut, usable_elevation::DECIMAL(6, 2) AS altitude_max,
    modified AS dee_date_derniere_modification, transformed AS dee_date_transformation, identifiant_origine,
    (SELECT jdd_code FROM datasets WHERE jdd_id = 'main') AS jdd_code, 'main' AS jdd_id, sensi_niveau, validite_niveau,
    decided_on AS validite_date_validation, json_object('lieu-dit', place_name)::VARCHAR AS donnee_complementaire,
    precision_geometrie, geometrie AS geom
FROM loaded
