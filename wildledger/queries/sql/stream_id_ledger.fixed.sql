SELECT identifiant_origine, identifiant_permanent AS reused_id, reused_id IS NULL AND n IS NOT NULL AS minted,
    coalesce(n, 0) AS n_deliveries
FROM main_ledger
FULL JOIN (SELECT id_obs::VARCHAR AS identifiant_origine, count(*) AS n FROM src_sightings GROUP BY ALL)
    USING (identifiant_origine)
