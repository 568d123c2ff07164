SELECT id_obs, usable_elevation AS recorded
FROM sightings
WHERE geometrie LIKE 'POINT(%' AND (usable_elevation IS NOT NULL AND date_debut < DATE '2022-01-01') IS NOT TRUE
