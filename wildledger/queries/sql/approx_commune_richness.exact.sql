SELECT code_insee, obs_year, count(DISTINCT id_obs) AS n_sightings, count(DISTINCT cd_ref) AS n_taxa,
    count(DISTINCT source_id) AS n_observers
FROM (FROM sightings WHERE obs_year IS NOT NULL AND code_insee <> '') LEFT JOIN listed_observers USING (id_obs)
GROUP BY code_insee, ROLLUP (obs_year)
