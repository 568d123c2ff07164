SELECT id_obs,
    (SELECT coalesce(max(cle_obs), 0) FROM kept_observations) + row_number() OVER (ORDER BY id_obs) AS cle_obs
FROM sightings
