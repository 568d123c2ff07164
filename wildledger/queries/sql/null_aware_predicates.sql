SELECT id_obs, statut_observation = 'Pr' AS is_present,
    (effectif > 0 OR effectif_min > 0 OR effectif_max > 0) IS TRUE AS has_positive_count,
    sensi_niveau = '0' AS is_publishable, validite_niveau IN ('3', '6') AS awaits_validation,
    statut_validation IN ('validée', 'non valide') AS is_judged, decision_validation NOT LIKE '%/%' AS note_lacks_date,
    effectif = 0 AS counted_none, effectif > 0 AND effectif < effectif_min AS counted_below_bound
FROM sightings
