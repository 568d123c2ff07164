WITH lists AS (
    SELECT id_obs, [try_cast(token AS BIGINT) FOR token IN string_split(structure, '&')] AS ids
    FROM sightings
    WHERE regexp_full_match(structure || '&', '( *[+-]?[0-9]+ *&)+')
)
SELECT id_obs, generate_subscripts(ids, 1)::INT AS position, unnest(ids) AS id_structure
FROM lists
WHERE list_count(ids) = len(ids)
