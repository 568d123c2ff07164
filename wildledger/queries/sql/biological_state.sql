SELECT id_obs, occ_etat_biologique FROM sightings
