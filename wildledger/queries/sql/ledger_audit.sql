WITH checked AS (
    SELECT cle_obs, o.jdd_id,
        o.identifiant_permanent IS NULL AS no_public_id,
        count(o.identifiant_permanent) OVER (PARTITION BY o.identifiant_permanent) > 1 AS shared_public_id,
        count(o.jdd_id || o.identifiant_origine)
            OVER (PARTITION BY o.jdd_id, o.identifiant_origine) > 1 AS repeated_source_id,
        l.identifiant_permanent IS NULL AS not_in_ledger,
        l.identifiant_permanent <> o.identifiant_permanent AS ledger_differs
    FROM observations o LEFT JOIN (SELECT DISTINCT * FROM id_ledger) l USING (jdd_id, identifiant_origine)
)
SELECT cle_obs, issue, jdd_id
FROM checked UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (cle_obs, jdd_id))))
WHERE applies
