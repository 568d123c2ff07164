SELECT jdd_id, count(*) FILTER (earlier) AS n_before, count(*) FILTER (later) AS n_after
FROM (
    SELECT jdd_id, true AS earlier, jdd_id IS DISTINCT FROM 'main' AS later FROM id_ledger
    UNION ALL SELECT jdd_id, false, true FROM main_observations)
GROUP BY ALL
