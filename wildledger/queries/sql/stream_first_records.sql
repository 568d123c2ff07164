SELECT code_insee, cd_ref, min(date_debut) AS first_date, first(id_obs ORDER BY date_debut, id_obs) AS first_id_obs,
    max(date_debut) AS last_date
FROM sightings
WHERE cd_ref IS NOT NULL AND date_debut IS NOT NULL AND code_insee <> '' AND effectif > 0 AND validite_niveau <> '4'
GROUP BY ALL
