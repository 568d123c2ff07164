SELECT table_name, jdd_id, count(*) AS n_before, count(*) FILTER (jdd_id IS DISTINCT FROM 'main') AS n_after
FROM (
    SELECT 'observations' AS table_name, jdd_id FROM observations
    UNION ALL SELECT 'id_ledger', jdd_id FROM id_ledger
    UNION ALL SELECT 'observation_people', jdd_id FROM observation_people LEFT JOIN observations USING (cle_obs))
GROUP BY ALL
