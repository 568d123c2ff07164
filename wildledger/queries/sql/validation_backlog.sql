WITH studies AS (
    SELECT id_etude, obs_year, count(*) AS n_sightings, count(*) FILTER (validite_niveau IN ('3', '6')) AS n_pending,
        count(*) FILTER (validite_niveau = '4') AS n_rejected, count(*) FILTER (decided_on >= date_debut) AS n_delays,
        list_sort(list((decided_on - date_debut)::INT) FILTER (decided_on >= date_debut)) AS delays
    FROM sightings
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[ceil(n_delays / 2)::BIGINT] AS median_delay,
    delays[ceil(9 * n_delays / 10)::BIGINT] AS p90_delay
FROM studies
