SELECT id_obs, cd_ref AS cd_nom, cd_ref, bad_code, '11.0' AS version_taxref, nom_cite FROM sightings
