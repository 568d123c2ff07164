SELECT cle_obs, cd_ref, year(date_debut)::INT AS obs_year, x, y, 'NON' AS dee_floutage
FROM point_observations WHERE sensi_niveau = '0'
UNION ALL
SELECT cle_obs, cd_ref, year(date_debut)::INT, floor(x / 10000) * 10000 + 5000, floor(y / 10000) * 10000 + 5000, 'OUI'
FROM point_observations WHERE sensi_niveau IN ('1', '2', '3')
