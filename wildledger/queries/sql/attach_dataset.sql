WITH provenance(code_idcnp_dispositif, organisme_gestionnaire_donnees, org_transformation, dee_floutage,
    diffusion_niveau_precision, ds_publique, statut_source, jdd_source_id, reference_biblio) AS (
    VALUES ('occasional', 'ORG', 'ORG', 'NON', '0', 'Re', 'Te', NULL::VARCHAR, NULL::VARCHAR)
)
SELECT identifiant_origine, jdd_id, jdd_code, jdd_metadonnee_dee_id, remarque_obs AS commentaire, provenance.*
FROM sightings, datasets, provenance
WHERE jdd_id = 'main'
