SELECT id_obs, 0 AS occ_sexe, corrected_sex AS corrected FROM sightings
