WITH links AS (
    SELECT id_obs, count(*) AS n
    FROM listed_observers JOIN accounts USING (source_id) JOIN accounts persons USING (nom, prenom)
    WHERE persons.has_organisation
    GROUP BY ALL
)
SELECT identifiant_origine, row_number() OVER (ORDER BY id_obs) AS cle_obs, true AS in_ledger,
    coalesce(n, 0) AS n_links,
    (SELECT count(*) FROM covered_points WHERE wkt = geometrie) AS n_zones, sensi_niveau = '0' AS published
FROM sightings LEFT JOIN links USING (id_obs)
WHERE NOT faulty
