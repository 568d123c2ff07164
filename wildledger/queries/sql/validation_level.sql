SELECT id_obs, validite_niveau FROM sightings
