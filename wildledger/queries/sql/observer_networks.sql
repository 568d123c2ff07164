WITH RECURSIVE together AS (
    SELECT DISTINCT a.id_personne, b.id_personne AS other FROM observer_links a JOIN observer_links b USING (cle_obs)
),
-- A network's smallest id is smaller than all of that person's companions, so walks start only from such persons.
reach(origin, id_personne) AS (
    SELECT id_personne, id_personne FROM together GROUP BY id_personne HAVING min(other) = id_personne
    UNION SELECT origin, other FROM reach JOIN together USING (id_personne) WHERE other > origin
)
SELECT id_personne, n_companions, network_id, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT id_personne, min(origin) AS network_id FROM reach GROUP BY ALL)
JOIN (SELECT id_personne, count(*) - 1 AS n_companions FROM together GROUP BY ALL) USING (id_personne)
