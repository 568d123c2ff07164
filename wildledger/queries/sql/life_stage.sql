SELECT id_obs, occ_stade_de_vie FROM sightings
