FROM kept_observations
UNION ALL
SELECT o.* REPLACE (coalesce(t.cd_ref, o.cd_nom) AS cd_nom, coalesce(t.cd_ref, o.cd_ref) AS cd_ref,
    if(t.cd_ref IS NULL, o.version_taxref, '11.0') AS version_taxref)
FROM main_observations o LEFT JOIN (FROM taxa WHERE cd_nom >= 0) t ON t.cd_nom = o.cd_nom
