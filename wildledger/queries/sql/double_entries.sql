SELECT id_obs, min(id_obs) OVER event AS keep_id_obs, count(*) OVER event AS group_size
FROM sightings
WHERE cd_nom IS NOT NULL AND date_obs IS NOT NULL AND geometrie IS NOT NULL AND observers IS NOT NULL
WINDOW event AS (PARTITION BY cd_nom, date_obs, heure_obs, geometrie, list_sort(list_distinct(observers)))
QUALIFY group_size > 1
