WITH persons AS (
    SELECT nom, prenom, id_personne AS stored_id, NULL AS added_from FROM people
    UNION ALL SELECT nom, prenom, NULL, source_id FROM newcomers
)
SELECT id_obs, source_id, stored_id, added_from
FROM listed_observers LEFT JOIN (accounts JOIN persons USING (nom, prenom)) USING (source_id)
WHERE id_obs IN (SELECT id_obs FROM sightings WHERE NOT faulty)
