SELECT id_obs, id_lieu_dit, place_name FROM sightings
