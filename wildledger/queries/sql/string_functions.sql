SELECT id_personne, nom, email, upper(trim(nom, ' ')) AS stored_surname,
    regexp_replace(lower(strip_accents(nom)), '[^a-z]', '', 'g') AS folded_surname,
    trim(coalesce(nom, '') || ' ' || coalesce(prenom, ''), ' ') AS entered_name,
    nullif(lower(trim(email, ' ')), '') AS compared_mail
FROM src_people
