WITH visits AS (
    SELECT *, year(date_debut)::INT AS obs_year, [floor(x / 1000), floor(y / 1000)] AS square
    FROM point_observations WHERE date_debut IS NOT NULL
),
yearly AS (
    SELECT cd_ref, obs_year, count(DISTINCT square) AS n_occupied, n_surveyed, n_occupied / n_surveyed AS occupancy
    FROM visits JOIN (SELECT obs_year, count(DISTINCT square) AS n_surveyed FROM visits GROUP BY ALL) USING (obs_year)
    WHERE statut_observation = 'Pr' AND cd_ref IS NOT NULL
    GROUP BY cd_ref, obs_year, n_surveyed
)
SELECT this.*, earlier.occupancy AS previous_occupancy
FROM yearly this LEFT JOIN yearly earlier ON earlier.cd_ref = this.cd_ref AND earlier.obs_year = this.obs_year - 1
