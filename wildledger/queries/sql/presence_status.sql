SELECT id_obs, statut_observation FROM sightings
