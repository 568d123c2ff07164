SELECT id_obs,
    to_json({
        obs_methode: obs_methode, occ_etat_biologique: occ_etat_biologique, occ_naturalite: '0', occ_sexe: 0,
        occ_stade_de_vie: occ_stade_de_vie, occ_statut_biogeographique: '1', occ_statut_biologique: '1',
        preuve_existante: '0', preuve_numerique: NULL, preuve_non_numerique: NULL, obs_contexte: 'localisation',
        obs_description: 'remarques_obs', occ_methode_determination: NULL})::VARCHAR AS descriptif_sujet,
    obs_methode, occ_etat_biologique, 0 AS occ_sexe, occ_stade_de_vie
FROM sightings
