SELECT DISTINCT cle_obs, id_personne, role_personne, jdd_id
FROM observation_people JOIN observations USING (cle_obs) JOIN people USING (id_personne)
