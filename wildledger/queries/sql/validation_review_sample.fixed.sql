SELECT cd_ref, unnest(generate_series(1, least(n_pending, 5)))::INT AS slot, n_pending
FROM (SELECT cd_ref, count(*) AS n_pending FROM sightings WHERE validite_niveau IN ('3', '6') AND cd_ref IS NOT NULL
    GROUP BY ALL)
