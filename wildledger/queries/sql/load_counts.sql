SELECT n_delivered, n_delivered - n_faulty - n_loaded AS n_repeats, n_faulty, n_loaded, n_main_before, n_kept,
    max_kept_key, n_kept + n_loaded AS n_total_after
FROM (SELECT count(*) AS n_delivered FROM src_sightings),
    (SELECT count(*) FILTER (faulty) AS n_faulty, count(*) FILTER (NOT faulty) AS n_loaded FROM sightings),
    (SELECT count(*) AS n_main_before FROM main_observations),
    (SELECT count(*) AS n_kept, max(cle_obs) AS max_kept_key FROM kept_observations)
