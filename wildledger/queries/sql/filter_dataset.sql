SELECT * FROM main_observations
