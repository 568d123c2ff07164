WITH RECURSIVE ended(cd_nom, accepted_code, hops) AS (
    SELECT cd_nom, if(cd_ref = cd_nom, cd_nom, NULL), 0 FROM taxa
    WHERE cd_ref = cd_nom OR cd_ref IS NULL OR cd_ref NOT IN (SELECT cd_nom FROM taxa)
    UNION ALL
    SELECT t.cd_nom, accepted_code, hops + 1 FROM ended JOIN taxa t ON t.cd_ref = ended.cd_nom AND t.cd_nom <> t.cd_ref
)
SELECT cd_nom, accepted_code, if(accepted_code IS NULL, NULL, ended.hops) AS hops,
    CASE WHEN accepted_code IS NOT NULL THEN 'resolved' WHEN ended.hops IS NOT NULL THEN 'broken'
        ELSE 'loop' END AS status
FROM taxa LEFT JOIN ended USING (cd_nom)
