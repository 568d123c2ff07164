SELECT id_obs, statut_observation, denombrement_min, denombrement_max, objet_denombrement, 'NSP' AS type_denombrement
FROM sightings
