WITH known(column_name, labels) AS (
    VALUES ('determination', ['Vu', 'Entendu', 'Indéterminé', 'Indice de présence', 'Cadavre', 'Capture']),
        ('type_effectif', ['Adulte', 'Indeterminé', 'Juvénile', 'Oeuf/ponte']),
        ('phenologie', ['Femelle', 'Mâle', 'Indeterminé']),
        ('precision', ['0 à 10m', '10 à 100m', '100 à 500m']),
        ('statut_validation', ['à valider', 'non valide', 'validée'])
),
used AS (
    FROM (SELECT id_obs, determination, type_effectif, phenologie, "precision", statut_validation FROM sightings)
    UNPIVOT (label FOR column_name IN (COLUMNS(* EXCLUDE (id_obs))))
)
SELECT column_name, label, count(*) AS n_sightings, min(id_obs) AS first_id_obs
FROM used JOIN known USING (column_name)
WHERE NOT list_contains(labels, label)
GROUP BY ALL
