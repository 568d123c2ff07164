SELECT id_obs, denombrement_min, denombrement_max FROM sightings
