SELECT id_personne, count(cle_obs) AS n_observations, count(DISTINCT cd_ref) AS n_taxa,
    count(DISTINCT jdd_id) AS n_datasets,
    count(DISTINCT date_debut) AS n_days, min(date_debut) AS first_date, max(date_debut) AS last_date,
    rank() OVER (ORDER BY n_observations DESC) AS activity_rank
FROM people LEFT JOIN (observer_links JOIN observations USING (cle_obs)) USING (id_personne)
GROUP BY id_personne
