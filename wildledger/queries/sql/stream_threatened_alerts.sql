WITH watched AS (FROM sightings SEMI JOIN sensitive_taxa USING (cd_ref))
SELECT id_obs, 'found_dead' AS alert, cd_ref, code_insee FROM watched WHERE determination = 'Cadavre'
UNION ALL SELECT id_obs, 'publishable', cd_ref, code_insee FROM watched WHERE diffusable
