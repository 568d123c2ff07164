-- Definitions that any statement in this folder may use. They favour being evidently right over being fast.
WITH RECURSIVE
run AS (SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_time),
parsed_sightings AS (
    SELECT *,
        CASE WHEN regexp_full_match(cd_nom, ' *[+-]?[0-9]+ *') THEN try_cast(cd_nom AS BIGINT) END AS taxon_code,
        [CASE WHEN regexp_full_match(token, ' *[+-]?[0-9]+ *') THEN try_cast(token AS BIGINT) END
            FOR token IN string_split(nullif(observateur, ''), '&')] AS tokens,
        coalesce(
            regexp_extract_all(decision_validation[2:], ' ([0-9]{2}/[0-9]{2}/[0-9]{0,4})', 1)[-1],
            regexp_extract(decision_validation, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1)) AS date_found,
        CASE WHEN regexp_matches(date_found, '/[0-9]{4}$')
            AND date_found NOT LIKE '%/0000' THEN date_found END AS date_text
    FROM (SELECT DISTINCT * FROM src_sightings)
),
sightings AS (
    SELECT s.*,
        id_obs::VARCHAR AS identifiant_origine,
        CASE WHEN taxon_code < 0 THEN taxon_code ELSE taxa.cd_ref END AS cd_ref,
        CASE WHEN list_count(tokens) = len(tokens) THEN tokens END AS observers,
        try_strptime(date_text, '%d/%m/%Y')::DATE AS decided_on,
        CASE WHEN elevation BETWEEN -9999 AND 9999 THEN elevation END AS usable_elevation,
        s.cd_nom IS NOT NULL AND taxon_code IS NULL AS bad_code,
        tokens IS NOT NULL AND observers IS NULL AS bad_list,
        elevation IS NOT NULL AND usable_elevation IS NULL AS bad_elevation,
        coalesce(contains(decision_validation, '/'), false) AND decided_on IS NULL AS bad_date,
        bad_code OR bad_list OR bad_elevation OR bad_date AS faulty,
        coalesce(nom_complet, nom_vern) AS nom_cite,
        if(effectif > 0, 'Pr', 'No') AS statut_observation,
        coalesce(if(effectif_min > 0, effectif_min, NULL), effectif, effectif_max) AS denombrement_min,
        coalesce(if(effectif_max > 0, effectif_max, NULL), effectif, effectif_min) AS denombrement_max,
        if(coalesce(effectif, nullif(effectif_min, 0), nullif(effectif_max, 0)) IS NULL, NULL, 'IND')
            AS objet_denombrement,
        coalesce(date_obs, date_debut_obs) AS date_debut,
        coalesce(date_obs, date_fin_obs) AS date_fin,
        year(date_debut)::INT AS obs_year,
        if(diffusable, '0', '4') AS sensi_niveau,
        -- Source labels and their codes in the exchange standard.
        if(statut_validation IS NULL, '6',
            coalesce(MAP {'à valider': '3', 'non valide': '4'}[statut_validation], '1')) AS validite_niveau,
        coalesce(MAP {'Vu': '0', 'Entendu': '1', 'Indice de présence': '20', 'Cadavre': '20',
            'Capture': '20'}[determination], '21') AS obs_methode,
        coalesce(MAP {'Vu': '2', 'Entendu': '2', 'Indéterminé': '0', 'Indice de présence': '0', 'Cadavre': '3',
            'Capture': '2'}[determination], '1') AS occ_etat_biologique,
        coalesce(MAP {'femelle': 2, 'mâle': 3, 'indeterminé': 1}[lower(phenologie)], 0) AS corrected_sex,
        coalesce(MAP {'Adulte': 2, 'Juvénile': 3, 'Oeuf/ponte': 9}[type_effectif], 0) AS occ_stade_de_vie,
        MAP {'0 à 10m': 10, '10 à 100m': 100, '100 à 500m': 500}["precision"] AS precision_geometrie,
        places.nom AS place_name,
        places.id IS NOT NULL AS place_known
    FROM parsed_sightings s
    LEFT JOIN taxa ON taxa.cd_nom = s.taxon_code
    LEFT JOIN (SELECT DISTINCT id, nom FROM src_places) places ON places.id = s.id_lieu_dit
),
listed_observers AS (
    SELECT id_obs, generate_subscripts(observers, 1)::INT AS position, unnest(observers) AS source_id FROM sightings
),
organisation_labels AS (
    SELECT id_structure, if(nom_structure = 'PERSO', 'Indépendant', nom_structure) AS organisme FROM src_organisations
),
accounts AS (
    SELECT *, trim(coalesce(nom, '') || ' ' || coalesce(prenom, ''), ' ') AS identite
    FROM (
        SELECT id_personne AS source_id, upper(trim(p.nom, ' ')) AS nom, trim(p.prenom, ' ') AS prenom, email AS mail,
            p.id_structure, organisme, o.id_structure IS NOT NULL AS has_organisation
        FROM src_people p LEFT JOIN organisation_labels o ON o.id_structure = p.id_structure)
),
newcomers AS (SELECT * FROM accounts ANTI JOIN people USING (nom, prenom) WHERE has_organisation),
name_matches AS (SELECT source_id, id_personne AS target_id FROM accounts JOIN people USING (nom, prenom)),
main_observations AS (SELECT * FROM observations WHERE jdd_id = 'main'),
kept_observations AS (SELECT * FROM observations WHERE jdd_id IS DISTINCT FROM 'main'),
main_ledger AS (SELECT DISTINCT * FROM id_ledger WHERE jdd_id = 'main'),
identified_sightings AS (
    SELECT sightings.*, identifiant_permanent AS reused_id,
        if(reused_id IS NULL, (FROM run), dee_date_derniere_modification) AS modified,
        coalesce(dee_date_transformation, (FROM run)) AS transformed
    FROM sightings LEFT JOIN main_ledger USING (identifiant_origine)
),
loaded AS (
    SELECT *, (SELECT coalesce(max(cle_obs), 0) FROM kept_observations) + row_number() OVER (ORDER BY id_obs) AS cle_obs
    FROM identified_sightings WHERE NOT faulty
),
sensitive_taxa AS (
    SELECT cd_ref FROM taxon_status
    WHERE threat IN ('CR', 'EN', 'RE', 'EW', 'NE', 'DD') OR protection IN ('EPN', 'EPC', 'EPI')
),
observer_links AS (SELECT DISTINCT cle_obs, id_personne FROM observation_people WHERE role_personne = 'Obs'),
point_texts AS (
    SELECT wkt, split_part(wkt[7:-2], ' ', 1)::DOUBLE AS x, split_part(wkt[7:-2], ' ', 2)::DOUBLE AS y
    FROM (SELECT geom FROM observations UNION SELECT geometrie FROM src_sightings
        UNION SELECT geometrie FROM src_places) t(wkt)
    WHERE wkt LIKE 'POINT(%'
),
point_observations AS (SELECT observations.*, x, y FROM observations JOIN point_texts ON wkt = geom),
zone_edges AS (
    SELECT zone_id, member_number, ring_number, x1, y1, lead(x1) OVER ring AS x2, lead(y1) OVER ring AS y2
    FROM (
        SELECT *, split_part(vertex, ' ', 1)::DOUBLE AS x1, split_part(vertex, ' ', 2)::DOUBLE AS y1
        FROM (SELECT zone_id, regexp_extract_all(geometrie, '\(\(.*?\)\)') AS members FROM zones),
            unnest(members) WITH ORDINALITY m(member_text, member_number),
            unnest(regexp_extract_all(member_text, '\(([^()]+)\)', 1)) WITH ORDINALITY r(ring_text, ring_number),
            unnest(string_split(ring_text, ',')) WITH ORDINALITY v(vertex, vertex_number))
    WINDOW ring AS (PARTITION BY zone_id, member_number, ring_number ORDER BY vertex_number)
    QUALIFY x2 IS NOT NULL
),
-- A ray due north crosses a ring an odd number of times if it starts inside.
points_by_ring AS (
    SELECT wkt, zone_id, member_number, ring_number,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS upon,
        count(*) FILTER (x < greatest(x1, x2) AND y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)) % 2 = 1 AS inside
    FROM point_texts JOIN zone_edges ON x >= least(x1, x2) AND x <= greatest(x1, x2)
    GROUP BY ALL
),
-- A member's first ring is its outline and the others are holes.
covered_points AS (
    SELECT DISTINCT wkt, zone_id FROM points_by_ring
    GROUP BY wkt, zone_id, member_number
    HAVING bool_or(ring_number = 1 AND (inside OR upon)) AND NOT bool_or(ring_number > 1 AND inside AND NOT upon)
)
