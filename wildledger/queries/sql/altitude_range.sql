SELECT id_obs, usable_elevation::DECIMAL(6, 2) AS altitude_min, altitude_min AS altitude_max FROM sightings
