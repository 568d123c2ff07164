SELECT id_obs, 'cd_nom' AS column_name, cd_nom AS bad_value, 'not an integer' AS reason FROM sightings WHERE bad_code
