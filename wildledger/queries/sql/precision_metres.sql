SELECT id_obs, precision_geometrie FROM sightings
