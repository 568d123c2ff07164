WITH firsts AS (
    SELECT DISTINCT ON (jdd_id, identifiant_origine) * FROM observations
    WHERE jdd_id IS NOT NULL AND identifiant_origine IS NOT NULL
    ORDER BY cle_obs
),
merged AS (
    SELECT jdd_id, identifiant_origine,
        coalesce(o.identifiant_permanent, l.identifiant_permanent) AS identifiant_permanent,
        coalesce(o.dee_date_derniere_modification, l.dee_date_derniere_modification) AS dee_date_derniere_modification,
        coalesce(o.dee_date_transformation, l.dee_date_transformation) AS dee_date_transformation,
        CASE WHEN l.jdd_id IS NULL THEN 'inserted' WHEN o.jdd_id IS NULL THEN 'retained' END AS one_sided,
        row(l.identifiant_permanent, l.dee_date_derniere_modification, l.dee_date_transformation) AS earlier
    FROM firsts o FULL JOIN (SELECT DISTINCT * FROM id_ledger) l USING (jdd_id, identifiant_origine)
)
SELECT * EXCLUDE (one_sided, earlier),
    coalesce(one_sided, if(
        earlier IS DISTINCT FROM row(identifiant_permanent, dee_date_derniere_modification, dee_date_transformation),
        'updated', 'unchanged')) AS action
FROM merged
