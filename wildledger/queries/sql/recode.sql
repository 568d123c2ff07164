SELECT determination, count(*) AS n_sightings, obs_methode, occ_etat_biologique FROM sightings GROUP BY ALL
