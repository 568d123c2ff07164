SELECT cle_obs, target_id AS id_personne, 'Obs' AS role_personne
FROM listed_observers
JOIN name_matches USING (source_id)
JOIN main_observations ON identifiant_origine = id_obs::VARCHAR
