SELECT NULL::BIGINT AS id_personne, identite, mail, NULL::VARCHAR AS organisme, prenom, nom,
    NULL::BOOLEAN AS anonymiser, source_id AS identifiant_origine
FROM accounts
