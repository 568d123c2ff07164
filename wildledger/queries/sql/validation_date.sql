SELECT id_obs, decided_on AS validite_date_validation FROM sightings
