SELECT id_obs, heure_obs || '-04:00' AS heure_debut, heure_debut AS heure_fin FROM sightings
