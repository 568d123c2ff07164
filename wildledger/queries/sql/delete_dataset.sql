SELECT * FROM kept_observations
