SELECT id_obs, json_object('lieu-dit', place_name)::VARCHAR AS donnee_complementaire FROM sightings
