WITH persons AS (SELECT nom, prenom, true AS stored FROM people UNION SELECT nom, prenom, true FROM newcomers)
SELECT source_id,
    CASE WHEN has_organisation IS NULL THEN 'unknown_id' WHEN nom IS NULL OR prenom IS NULL THEN 'null_name'
        ELSE 'no_organisation' END AS reason,
    count(DISTINCT id_obs) AS n_sightings
FROM listed_observers LEFT JOIN accounts USING (source_id) LEFT JOIN persons USING (nom, prenom)
WHERE stored IS NULL
GROUP BY ALL
