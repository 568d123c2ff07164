SELECT cd_ref, list(usable_elevation ORDER BY usable_elevation) AS elevations
FROM sightings
WHERE cd_ref IS NOT NULL AND usable_elevation IS NOT NULL
GROUP BY ALL
