WITH originals AS (
    SELECT p.id_personne, p.anonymiser, min(q.id_personne) AS original
    FROM people p JOIN people q ON p.nom IS NOT DISTINCT FROM q.nom AND p.prenom IS NOT DISTINCT FROM q.prenom
    WHERE p.id_personne = q.id_personne
        OR p.mail = q.mail AND p.mail <> ''
        OR concat(p.mail, q.mail) = '' AND p.identifiant_origine = q.identifiant_origine
            AND p.organisme IS NOT DISTINCT FROM q.organisme
    GROUP BY ALL
),
folded AS (
    SELECT original, bool_or(id_personne <> original AND anonymiser IS NOT FALSE) AS shielded, count(cle_obs) AS n_links
    FROM originals LEFT JOIN observation_people USING (id_personne)
    GROUP BY ALL
)
SELECT people.* REPLACE (anonymiser OR shielded AS anonymiser), n_links
FROM people JOIN folded ON original = id_personne
