WITH stored AS (
    SELECT moment, cd_ref, false AS is_main, sensi_niveau
    FROM kept_observations, unnest(['listed', 'imported']) m(moment)
    UNION ALL SELECT 'listed', cd_ref, true, sensi_niveau FROM main_observations
    UNION ALL SELECT 'imported', cd_ref, true, sensi_niveau FROM loaded
),
marked AS (
    SELECT *, coalesce(cd_ref IN (FROM sensitive_taxa), false) AS is_listed FROM stored
)
SELECT moment, cd_ref, is_listed, count(*) FILTER (is_main) AS n_main,
    count(*) FILTER (is_main AND (is_listed OR sensi_niveau = '4')) AS n_withheld,
    count(*) FILTER (sensi_niveau = '0' AND NOT (is_main AND is_listed)) AS n_published
FROM marked
GROUP BY ALL
