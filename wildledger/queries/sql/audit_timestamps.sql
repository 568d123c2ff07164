SELECT id_obs, modified AS dee_date_derniere_modification, transformed AS dee_date_transformation
FROM identified_sightings
