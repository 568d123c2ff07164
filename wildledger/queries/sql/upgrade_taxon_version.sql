SELECT cle_obs, coalesce(t.cd_ref, o.cd_nom) AS cd_nom, coalesce(t.cd_ref, o.cd_ref) AS cd_ref,
    if(t.cd_ref IS NULL, o.version_taxref, '11.0') AS version_taxref,
    CASE WHEN o.cd_nom < 0 THEN 'local' WHEN t.cd_ref IS NULL THEN 'unresolved'
        WHEN t.cd_ref = o.cd_ref THEN 'confirmed' ELSE 'replaced' END AS outcome
FROM observations o LEFT JOIN (FROM taxa WHERE cd_nom >= 0) t ON t.cd_nom = o.cd_nom
