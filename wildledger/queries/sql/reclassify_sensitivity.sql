WITH marked AS (SELECT cle_obs FROM main_observations SEMI JOIN sensitive_taxa USING (cd_ref))
SELECT cle_obs, COLUMNS('^sensi') FROM observations ANTI JOIN marked USING (cle_obs)
UNION ALL SELECT cle_obs, 'OUI', run_time, '4', 'Ref_provisoire_971', '1.0' FROM marked, run
