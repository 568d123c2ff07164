WITH labels AS (SELECT id_personne, if(NOT anonymiser AND identite <> '', identite, 'ANONYME') AS label FROM people)
SELECT cle_obs, count(label) AS n_observers, string_agg(label, ', ' ORDER BY id_personne) AS credits
FROM observations LEFT JOIN (observer_links JOIN labels USING (id_personne)) USING (cle_obs)
GROUP BY ALL
