SELECT jdd_id, jdd_code, jdd_description, jdd_cadre, false AS is_new FROM datasets
UNION ALL
SELECT jdd_id, min(jdd_code), NULL, 'occasional', true
FROM (SELECT jdd_id, jdd_code FROM observations WHERE jdd_id IS NOT NULL UNION ALL SELECT 'main', NULL)
    ANTI JOIN datasets USING (jdd_id)
GROUP BY jdd_id
