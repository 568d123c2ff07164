SELECT id_obs, validite_niveau, decided_on AS validite_date_validation, bad_date FROM sightings
