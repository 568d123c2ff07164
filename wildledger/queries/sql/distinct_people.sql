SELECT DISTINCT source_id AS identifiant_origine, nom, prenom, identite, mail, organisme, false AS anonymiser
FROM accounts
WHERE has_organisation
