SELECT zone_id, cd_ref, count(*) AS n_observations, count(DISTINCT jdd_id) AS n_datasets,
    min(date_debut) AS first_date, max(date_debut) AS last_date, max(denombrement_max) AS max_count
FROM observations JOIN covered_points ON wkt = geom
WHERE statut_observation = 'Pr' AND cd_ref IS NOT NULL
GROUP BY ALL
