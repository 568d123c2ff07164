WITH placed AS (
    SELECT cle_obs, cd_ref, cell_size, floor(x / cell_size)::BIGINT AS cell_x, floor(y / cell_size)::BIGINT AS cell_y,
        count(cd_ref) OVER (PARTITION BY cell_size, cell_x, cell_y, cd_ref) AS n_of_taxon
    FROM point_observations, (VALUES (1000), (10000)) sizes(cell_size)
    WHERE statut_observation = 'Pr'
)
SELECT cell_size, cell_x, cell_y, count(DISTINCT cle_obs) AS n_observations, count(DISTINCT cd_ref) AS n_taxa,
    count(DISTINCT id_personne) AS n_observers, first(cd_ref ORDER BY n_of_taxon DESC, cd_ref) AS top_taxon
FROM placed LEFT JOIN observer_links USING (cle_obs)
GROUP BY ALL
