WITH staged_people AS (SELECT id_personne, nom, prenom, email, id_structure FROM src_people),
profiles(table_name, column_name, counts) AS (
    SELECT 'src_sightings' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM src_sightings) ON COLUMNS(*))
    UNION ALL SELECT 'src_people' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM staged_people) ON COLUMNS(*))
    UNION ALL SELECT 'src_organisations' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM src_organisations) ON COLUMNS(*))
    UNION ALL SELECT 'src_places' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM src_places) ON COLUMNS(*))
)
SELECT table_name, column_name, counts[1] AS n_rows, counts[1] - counts[2] AS n_null, counts[3] AS n_distinct
FROM profiles
