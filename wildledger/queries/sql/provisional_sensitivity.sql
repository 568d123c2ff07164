WITH levels(sensi_niveau, sensible, sensi_date_attribution, sensi_referentiel, sensi_version_referentiel) AS (
    SELECT '0', 'OUI', NULL, NULL, NULL UNION ALL SELECT '4', 'NON', run_time, 'ORG', 'ORG V1.0' FROM run
)
SELECT id_obs, sensible, sensi_date_attribution, sensi_niveau, sensi_referentiel, sensi_version_referentiel
FROM sightings JOIN levels USING (sensi_niveau)
