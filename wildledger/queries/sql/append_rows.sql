FROM observation_people
UNION ALL
SELECT cle_obs, target_id, 'Obs'
FROM listed_observers
JOIN name_matches USING (source_id)
JOIN main_observations ON identifiant_origine = id_obs::VARCHAR
