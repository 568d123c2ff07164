SELECT DISTINCT observation_people.*, jdd_id FROM observation_people LEFT JOIN observations USING (cle_obs)
