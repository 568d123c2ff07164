SELECT id_obs, obs_methode FROM sightings
