SELECT id_obs, objet_denombrement FROM sightings
