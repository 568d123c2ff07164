SELECT id_obs, date_debut AS seen_on, decided_on, run_time FROM sightings, run
