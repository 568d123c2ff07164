WITH checked AS (
    SELECT id_obs,
        coalesce(date_obs, date_debut_obs, date_fin_obs) IS NULL AS no_date,
        date_obs IS NULL AND date_debut_obs > date_fin_obs AS reversed_dates,
        effectif < 0 OR effectif_min < 0 OR effectif_max < 0 AS negative_count,
        denombrement_min > denombrement_max AS reversed_counts,
        statut_observation = 'No' AND (effectif_min > 0 OR effectif_max > 0) AS absent_with_count,
        geometrie IS NULL OR geometrie LIKE '% EMPTY' AS no_geometry,
        id_lieu_dit IS NOT NULL AND NOT place_known AS unknown_place
    FROM sightings
)
SELECT id_obs, flag FROM checked UNPIVOT (applies FOR flag IN (COLUMNS(* EXCLUDE (id_obs)))) WHERE applies
