SELECT id_obs, corrected_status AS statut_observation, corrected_status <> s.statut_observation AS presence_changed,
    corrected_sex AS occ_sexe, if(diffusable, 'NON', 'OUI') AS sensible, localisation AS obs_contexte,
    remarque_obs AS obs_description
FROM (SELECT *, if(effectif > 0 OR effectif_min > 0 OR effectif_max > 0, 'Pr', 'No') AS corrected_status
    FROM sightings) s
