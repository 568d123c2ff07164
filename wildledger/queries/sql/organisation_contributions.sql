SELECT id_structure, obs_year, organisme, count(DISTINCT id_obs) AS n_sightings,
    count(DISTINCT id_obs) FILTER (diffusable) AS n_publishable, count(DISTINCT source_id) AS n_observers
FROM sightings JOIN listed_observers USING (id_obs) JOIN accounts USING (source_id)
WHERE has_organisation
GROUP BY ALL
