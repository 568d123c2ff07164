SELECT jdd_id, attribute,
    if(json_type(descriptif_sujet, '$.' || attribute) IN ('VARCHAR', 'BIGINT', 'UBIGINT'),
        json_extract_string(descriptif_sujet, '$.' || attribute), NULL) AS code,
    count(*) AS n_observations
FROM observations, unnest(['obs_methode', 'occ_etat_biologique', 'occ_sexe', 'occ_stade_de_vie']) attributes(attribute)
GROUP BY ALL
