SELECT date_trunc('month', date_debut)::DATE AS month_start, cd_ref, count(*) AS n_sightings,
    count(*) FILTER (effectif > 0) AS n_present,
    coalesce(sum(effectif) FILTER (effectif > 0), 0)::BIGINT AS n_individuals
FROM sightings
WHERE date_debut IS NOT NULL
GROUP BY ALL
