SELECT 'main' AS jdd_id, (SELECT jdd_code FROM datasets WHERE jdd_id = 'main') AS jdd_code, count(*) AS n_observations
FROM main_observations
