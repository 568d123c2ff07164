SELECT id_obs, date_debut, date_fin FROM sightings
