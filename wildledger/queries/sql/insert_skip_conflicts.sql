FROM people
UNION ALL
SELECT (SELECT coalesce(max(id_personne), 0) FROM people) + row_number() OVER (ORDER BY source_id),
    identite, mail, organisme, prenom, nom, false, source_id
FROM newcomers n
WHERE NOT EXISTS (FROM newcomers rival
    WHERE rival.nom = n.nom AND rival.prenom = n.prenom AND rival.source_id < n.source_id)
