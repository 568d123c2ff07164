SELECT id_personne AS stored_id, * EXCLUDE (id_personne) FROM people
UNION ALL SELECT NULL, identite, mail, organisme, prenom, nom, false, source_id FROM newcomers
