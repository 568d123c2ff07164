SELECT source_id, coalesce(persons.n, 0) AS n_targets, coalesce(namesakes.n - 1, 0) AS n_namesakes, has_organisation,
    CASE WHEN nom IS NULL OR prenom IS NULL THEN 'null_name' WHEN n_targets = 0 THEN 'unmatched'
        WHEN n_targets = 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM accounts
LEFT JOIN (SELECT nom, prenom, count(*) AS n FROM people GROUP BY ALL) persons USING (nom, prenom)
LEFT JOIN (SELECT nom, prenom, count(*) AS n FROM accounts GROUP BY ALL) namesakes USING (nom, prenom)
