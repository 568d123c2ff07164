SELECT id_obs, nom_cite, coalesce(nullif(nom_complet, ''), nullif(nom_vern, '')) AS first_filled_name FROM sightings
