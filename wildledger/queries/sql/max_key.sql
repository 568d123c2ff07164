SELECT max(cle_obs) AS max_key, (SELECT max(cle_obs) FROM kept_observations) AS max_kept_key FROM observations
