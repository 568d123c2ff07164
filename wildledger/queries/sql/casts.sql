SELECT id_obs, identifiant_origine AS id_text, taxon_code, usable_elevation::DECIMAL(6, 2) AS altitude FROM sightings
