SELECT identifiant_origine, cd_ref, nom_cite, statut_observation, date_debut, sensi_niveau, place_name,
    geometrie AS geom
FROM sightings
WHERE NOT faulty
