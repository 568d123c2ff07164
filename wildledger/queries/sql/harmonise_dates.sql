SELECT id_obs, date_debut, date_fin, heure_obs || '-04:00' AS heure_debut, heure_debut AS heure_fin,
    CAST(NULL AS DATE) AS date_determination
FROM sightings
