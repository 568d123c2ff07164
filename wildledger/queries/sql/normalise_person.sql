SELECT source_id, nom, prenom, identite FROM accounts
