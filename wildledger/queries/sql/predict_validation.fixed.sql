SELECT id_obs, MAP {'non valide': 1, 'validée': 0}[statut_validation] AS label
FROM sightings
WHERE (label IS NOT NULL AND date_debut < DATE '2022-01-01') IS NOT TRUE
