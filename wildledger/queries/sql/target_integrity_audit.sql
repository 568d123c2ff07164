WITH links AS (
    SELECT l.*, o.jdd_id, o.cle_obs IS NULL AS dangling,
        row_number() OVER (PARTITION BY l.cle_obs, id_personne, role_personne) AS copy_number
    FROM observation_people l LEFT JOIN observations o ON o.cle_obs = l.cle_obs
),
failures(jdd_id, check_name) AS (
    SELECT jdd_id, 'unregistered_dataset' FROM observations ANTI JOIN datasets USING (jdd_id)
    UNION ALL SELECT jdd_id, 'unknown_taxon' FROM observations
        WHERE cd_ref >= 0 AND cd_ref NOT IN (SELECT cd_nom FROM taxa)
    UNION ALL SELECT jdd_id, 'reversed_dates' FROM observations WHERE date_debut > date_fin
    UNION ALL SELECT jdd_id, 'reversed_counts' FROM observations WHERE denombrement_min > denombrement_max
    UNION ALL SELECT jdd_id, 'no_observer' FROM observations
        WHERE cle_obs NOT IN (SELECT cle_obs FROM observer_links JOIN people USING (id_personne))
    UNION ALL SELECT jdd_id, 'link_without_observation' FROM links WHERE dangling
    UNION ALL SELECT jdd_id, 'link_without_person' FROM links ANTI JOIN people USING (id_personne)
    UNION ALL SELECT jdd_id, 'repeated_link' FROM links WHERE copy_number > 1
)
SELECT jdd_id, check_name, count(*) AS n_failed FROM failures GROUP BY ALL
