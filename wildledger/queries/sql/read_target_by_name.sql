WITH imported AS (SELECT coalesce(reused_id, 'fresh ' || id_obs) AS id, sensi_niveau FROM loaded),
stored(moment, id, sensi_niveau) AS (
    SELECT 'before', identifiant_permanent, sensi_niveau FROM observations
    UNION ALL SELECT 'after', identifiant_permanent, sensi_niveau FROM kept_observations
    UNION ALL SELECT 'after', id, sensi_niveau FROM imported
),
moments AS (FROM unnest(['before', 'after']) m(moment)),
all_rows(moment, table_name, id) AS (
    SELECT moment, 'observations', id FROM stored
    UNION ALL SELECT moment, 'published', id FROM stored WHERE sensi_niveau = '0'
    UNION ALL SELECT moment, 'id_ledger', identifiant_permanent FROM id_ledger, moments
        WHERE moment = 'before' OR jdd_id IS DISTINCT FROM 'main'
    UNION ALL SELECT 'after', 'id_ledger', id FROM imported
    UNION ALL SELECT moment, 'people', id_personne::VARCHAR FROM people, moments
    UNION ALL SELECT 'after', 'people', 'fresh ' || source_id FROM newcomers
    UNION ALL SELECT moment, 'datasets', jdd_id FROM datasets, moments
    UNION ALL SELECT 'after', 'datasets', 'main' WHERE NOT EXISTS (FROM datasets WHERE jdd_id = 'main')
),
counted AS (SELECT moment, table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM all_rows GROUP BY ALL)
SELECT moment, table_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS n_ids
FROM (FROM moments, unnest(['observations', 'id_ledger', 'published', 'people', 'datasets']) t(table_name))
LEFT JOIN counted USING (moment, table_name)
