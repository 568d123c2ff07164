SELECT cd_ref, validite_niveau, count(*) AS n_sightings, count(*) FILTER (effectif > 0) AS n_present,
    sum(denombrement_min)::BIGINT AS individuals_min, sum(denombrement_max)::BIGINT AS individuals_max
FROM sightings
GROUP BY ALL
