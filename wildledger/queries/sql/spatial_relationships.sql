SELECT cle_obs, zone_id, zone_type FROM main_observations JOIN covered_points ON wkt = geom JOIN zones USING (zone_id)
