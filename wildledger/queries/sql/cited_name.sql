SELECT id_obs, nom_cite FROM sightings
