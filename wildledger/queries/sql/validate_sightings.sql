SELECT id_obs, 'cd_nom' AS column_name, cd_nom AS bad_value FROM sightings WHERE bad_code
UNION ALL SELECT id_obs, 'observateur', observateur FROM sightings WHERE bad_list
UNION ALL SELECT id_obs, 'elevation', elevation::VARCHAR FROM sightings WHERE bad_elevation
UNION ALL SELECT id_obs, 'decision_validation', decision_validation FROM sightings WHERE bad_date
