SELECT id_obs, decision_validation AS note,
    if(date_text IS NULL, note, array_to_string(list_reverse(string_split(date_text, '/')), '-')) AS rewritten
FROM sightings
