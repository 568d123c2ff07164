SELECT id_obs, place_name, json_object('lieu-dit', place_name)::VARCHAR AS donnee_complementaire,
    height AS altitude_min, unrecorded AS altitude_moy, height AS altitude_max, bad_elevation,
    unrecorded AS profondeur_min, unrecorded AS profondeur_moy, unrecorded AS profondeur_max,
    precision_geometrie, 'St' AS nature_objet_geo, geometrie AS geom
FROM (SELECT *, usable_elevation::DECIMAL(6, 2) AS height, CAST(NULL AS DECIMAL(6, 2)) AS unrecorded FROM sightings)
