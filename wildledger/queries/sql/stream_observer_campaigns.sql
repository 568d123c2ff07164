WITH outings AS (
    SELECT source_id, date_obs, count(DISTINCT id_obs) AS n FROM listed_observers JOIN sightings USING (id_obs)
    WHERE date_obs IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT source_id, date_obs AS first_date FROM outings o
    WHERE NOT EXISTS (FROM outings earlier
        WHERE earlier.source_id = o.source_id AND o.date_obs - earlier.date_obs BETWEEN 1 AND 3)
)
SELECT o.source_id, first_date, max(date_obs) AS last_date, count(*) AS n_days, sum(n)::BIGINT AS n_sightings
FROM outings o ASOF JOIN openings ON openings.source_id = o.source_id AND date_obs >= first_date
GROUP BY ALL
