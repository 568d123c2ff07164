SELECT id_obs, identifiant_permanent, dee_date_derniere_modification, dee_date_transformation
FROM sightings LEFT JOIN main_ledger USING (identifiant_origine)
