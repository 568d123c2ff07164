SELECT cle_obs, 'détermination' AS parametre, determination AS valeur
FROM main_observations JOIN sightings USING (identifiant_origine)
WHERE valeur IS NOT NULL
